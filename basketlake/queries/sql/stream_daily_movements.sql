-- uses: classified_source
SELECT ts_movimiento::DATE::TIMESTAMP AS window_start, cd_oficina_ventas AS office, movement_type,
       count(*) AS posting_count,
       coalesce(sum(vr_venta_soles_sin_flete), 0)::DOUBLE AS revenue
FROM (SELECT DISTINCT * FROM classified_source WHERE ts_movimiento IS NOT NULL) GROUP BY 1, 2, 3
