-- uses: current_lines
WITH delays AS (
  SELECT date_trunc('month', fc_movimiento)::DATE AS month, (ts_movimiento::DATE - fc_movimiento)::INT AS delay,
         date_trunc('month', ts_movimiento) > date_trunc('month', fc_movimiento) AS later_month
  FROM current_lines WHERE fc_movimiento IS NOT NULL AND ts_movimiento IS NOT NULL)
SELECT month, count(*) AS line_count, count(*) FILTER (delay >= 1) AS late_lines,
       count(*) FILTER (later_month) AS later_month_lines,
       list(delay ORDER BY delay)[(99 * count(*) + 99) // 100] AS p99_delay_days, max(delay) AS max_delay_days
FROM delays GROUP BY month
