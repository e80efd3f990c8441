-- uses: classified_history
WITH states AS (
  SELECT * FROM (SELECT *, false AS is_now FROM classified_history WHERE _ingested_at < '2025-01-02'
                 UNION ALL SELECT *, true FROM classified_history)
  QUALIFY row_number() OVER (PARTITION BY is_now, nu_factura, nu_item_factura
                             ORDER BY ts_movimiento DESC NULLS FIRST, _ingested_at DESC) = 1),
months AS (
  SELECT date_trunc('month', fc_movimiento)::DATE AS month, count(*) FILTER (NOT is_now) AS lines_then,
         count(*) FILTER (is_now) AS lines_now,
         coalesce(sum(vr_venta_soles_sin_flete) FILTER (NOT is_now), 0) AS earlier,
         coalesce(sum(vr_venta_soles_sin_flete) FILTER (is_now), 0) AS later
  FROM states WHERE movement_type = 'sale' GROUP BY 1)
SELECT month, lines_then, lines_now, earlier::DOUBLE AS revenue_then, later::DOUBLE AS revenue_now,
       (later - earlier)::DOUBLE AS revenue_change
FROM months
