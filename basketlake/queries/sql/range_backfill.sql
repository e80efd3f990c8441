-- uses: landed_lines, classified_source
WITH after AS (
  SELECT * FROM (SELECT * EXCLUDE (_ingested_at, _pipeline_run_id, _source_system, _source_table, _extract_type,
                                   _watermark_value, ingestion_date), 0 AS arrival FROM landed_lines
                 UNION ALL SELECT *, 1 FROM classified_source WHERE fc_movimiento BETWEEN '2024-07-01' AND '2025-06-30')
  QUALIFY row_number() OVER (PARTITION BY nu_factura, nu_item_factura
                             ORDER BY ts_movimiento DESC NULLS FIRST, arrival DESC) = 1),
altered AS (SELECT * EXCLUDE (arrival) FROM after EXCEPT SELECT * EXCLUDE (_ingested_at, _pipeline_run_id,
    _source_system, _source_table, _extract_type, _watermark_value, ingestion_date) FROM landed_lines)
SELECT a.nu_factura, a.nu_item_factura, if(o.nu_factura IS NULL, 'added', 'changed') AS change_type, a.ts_movimiento,
       a.vr_venta_soles_sin_flete AS revenue, o.vr_venta_soles_sin_flete AS old_revenue
FROM altered a LEFT JOIN landed_lines o ON o.nu_factura = a.nu_factura AND o.nu_item_factura = a.nu_item_factura
