-- uses: typed_sales_load
SELECT file_name, count(*) FILTER (error IS NULL) AS landed_rows, count(error) AS rejected_rows,
       max(ts_movimiento) AS last_ts,
       coalesce(sum(vr_venta_soles_sin_flete), 0) AS revenue
FROM typed_sales_load JOIN ventas_json USING (record_id) GROUP BY 1
