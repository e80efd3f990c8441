-- uses: sale_lines
-- One market for 2024 and one for 2025.
SELECT year(date) AS market, invoice_id, product_id FROM sale_lines WHERE year(date) IN (2024, 2025)
