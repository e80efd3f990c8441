WITH marked AS (
  SELECT *, _ingested_at >= '2025-07-01' OR row_number() OVER (
              PARTITION BY nu_factura, nu_item_factura
              ORDER BY ts_movimiento DESC NULLS FIRST, _ingested_at DESC) = 1 AS kept
  FROM ventas_bronze)
SELECT date_trunc('month', _ingested_at)::DATE AS month, count(*) AS rows_before, count(*) FILTER (kept) AS rows_after,
       count(DISTINCT (nu_factura, nu_item_factura)) FILTER (kept) AS lines_after
FROM marked GROUP BY 1
