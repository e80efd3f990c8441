-- uses: holiday_ingest, current_lines
-- The national holidays of the years with sales.
SELECT * FROM holiday_ingest WHERE country_code = 'PE' AND year(date) IN (SELECT year(fc_movimiento) FROM current_lines)
