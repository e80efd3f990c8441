-- uses: current_lines, holiday_ingest
WITH years AS (SELECT year(fc_movimiento)::INT AS year, count(*) AS line_count FROM current_lines
               WHERE fc_movimiento IS NOT NULL GROUP BY 1),
countries AS (SELECT country_code FROM feriados_json UNION SELECT unnest(['PE', 'XC'])),
days AS (SELECT country_code, year(date)::INT AS year, count(DISTINCT date) AS n FROM holiday_ingest GROUP BY 1, 2),
files AS (
  SELECT country_code, holiday_year::INT AS year, CASE WHEN json_valid(payload) THEN CASE
         WHEN json_type(payload) = 'ARRAY' THEN json_extract(payload, '$[*]') END END AS items
  FROM feriados_json),
asked AS (
  SELECT country_code, year,
         bool_or(items IS NULL OR len([e FOR e IN items IF (e ->> 'name') IS NULL
                                       OR try_cast(e ->> 'date' AS DATE) IS NULL
                                       OR NOT regexp_full_match(e ->> 'date', '\d{4}-\d{2}-\d{2}')]) > 0) AS broken
  FROM files GROUP BY 1, 2)
SELECT country_code, year, line_count, coalesce(n, 0) AS holiday_days,
       CASE WHEN n > 0 THEN 'covered' WHEN broken IS NULL THEN 'missing' WHEN broken THEN 'rejected'
            ELSE 'empty' END AS status
FROM countries CROSS JOIN years LEFT JOIN days USING (country_code, year) LEFT JOIN asked USING (country_code, year)
