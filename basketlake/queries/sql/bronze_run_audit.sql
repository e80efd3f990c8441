WITH marked AS (
  SELECT *, _ingested_at = min(_ingested_at) OVER (PARTITION BY nu_factura, nu_item_factura) AS is_first,
         row_number() OVER (PARTITION BY nu_factura, nu_item_factura
                            ORDER BY ts_movimiento DESC NULLS FIRST, _ingested_at DESC) = 1 AS is_current
  FROM ventas_bronze)
SELECT _pipeline_run_id AS run_id, min(_ingested_at) AS ingested_at, bool_or(_extract_type = 'full') AS full_extract,
       count(*) AS row_count, count(DISTINCT (nu_factura, nu_item_factura)) AS line_count,
       min(ts_movimiento) AS first_ts, max(ts_movimiento) AS last_ts,
       count(DISTINCT (nu_factura, nu_item_factura)) FILTER (is_first) AS new_lines,
       count(*) FILTER (is_current) AS current_lines
FROM marked GROUP BY 1
