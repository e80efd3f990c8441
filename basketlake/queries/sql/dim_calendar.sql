-- uses: sales_holidays, current_lines
WITH days AS (SELECT unnest(generate_series(min(fc_movimiento)::TIMESTAMP, max(fc_movimiento)::TIMESTAMP,
                                            INTERVAL 1 DAY)) AS date
              FROM current_lines),
     names AS (SELECT date, string_agg(DISTINCT localName, ' | ' ORDER BY localName) AS holiday_name FROM sales_holidays
               GROUP BY date)
SELECT d.date, year(d.date)::INT AS year, month(d.date)::INT AS month, day(d.date)::INT AS day,
       dayname(d.date) AS day_of_week,
       isodow(d.date) >= 6 AS is_weekend, holiday_name, holiday_name IS NOT NULL AS is_holiday
FROM days d LEFT JOIN names n ON n.date = d.date
