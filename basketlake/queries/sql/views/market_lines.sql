-- uses: sale_lines
-- All sale lines as a single market.
SELECT 0 AS market, invoice_id, product_id FROM sale_lines
