-- uses: landed_lines, main_cursor
WITH source AS (
  SELECT ventas.* FROM ventas, main_cursor
  WHERE cursor_at IS NULL OR ts_movimiento IS NULL OR ts_movimiento <= cursor_at
  QUALIFY row_number() OVER (PARTITION BY nu_factura, nu_item_factura ORDER BY ts_movimiento DESC NULLS FIRST) = 1),
lake AS (SELECT * EXCLUDE (_ingested_at, _pipeline_run_id, _source_system, _source_table, _extract_type,
                           _watermark_value, ingestion_date, movement_type) FROM landed_lines),
s AS (SELECT * FROM source EXCEPT SELECT * FROM lake),
l AS (SELECT * FROM lake EXCEPT SELECT * FROM source)
SELECT coalesce(s.nu_factura, l.nu_factura) AS nu_factura,
       coalesce(s.nu_item_factura, l.nu_item_factura) AS nu_item_factura,
       CASE WHEN l.nu_factura IS NULL THEN 'missing_in_lake' WHEN s.nu_factura IS NULL THEN 'missing_in_source'
            WHEN s.ts_movimiento IS DISTINCT FROM l.ts_movimiento THEN 'other_version'
              ELSE 'other_values' END AS status,
       s.ts_movimiento AS source_ts, l.ts_movimiento AS lake_ts,
       s.vr_venta_soles_sin_flete AS source_revenue, l.vr_venta_soles_sin_flete AS lake_revenue
FROM s FULL JOIN l ON s.nu_factura = l.nu_factura AND s.nu_item_factura = l.nu_item_factura
