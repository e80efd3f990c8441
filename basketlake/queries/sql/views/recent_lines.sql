-- uses: sale_lines
-- The lines of the last 180 days.
SELECT 0 AS market, * FROM sale_lines WHERE date >= (SELECT max(date) FROM sale_lines) - 179
