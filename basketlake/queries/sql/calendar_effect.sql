-- uses: sale_lines, dim_calendar
WITH days AS (SELECT date, CASE WHEN is_holiday THEN 'holiday' WHEN is_weekend THEN 'weekend'
                     ELSE 'workday' END AS day_type FROM dim_calendar),
lines AS (SELECT cd_jerarquia_nivel_1 AS category_code, day_type, revenue
          FROM sale_lines l JOIN days d ON d.date = l.date LEFT JOIN jerarquia ON cd_numero_material = product_id),
cells AS (
  SELECT category_code, t.day_type, day_count,
         coalesce(sum(revenue) FILTER (lines.day_type = t.day_type), 0)::DOUBLE AS revenue
  FROM lines, (SELECT day_type, count(*) AS day_count FROM days GROUP BY 1) t GROUP BY 1, 2, 3)
SELECT *, revenue / day_count AS revenue_per_day,
       revenue / day_count / nullif(max(revenue / day_count) FILTER (day_type = 'workday') OVER
                                    (PARTITION BY category_code), 0) AS workday_ratio
FROM cells
