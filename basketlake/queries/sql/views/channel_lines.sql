-- uses: sale_lines
-- One market per distribution channel.
SELECT channel AS market, invoice_id, product_id FROM sale_lines WHERE channel IS NOT NULL
