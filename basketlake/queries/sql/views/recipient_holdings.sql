-- uses: sale_lines
-- Holdings with delivery points in place of customers.
SELECT DISTINCT recipient_id AS customer_id, product_id FROM sale_lines
WHERE recipient_id IS NOT NULL AND product_id IS NOT NULL
