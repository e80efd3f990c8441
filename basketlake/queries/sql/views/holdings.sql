-- uses: sale_lines
-- The products that each customer owns.
SELECT DISTINCT customer_id, product_id FROM sale_lines WHERE customer_id IS NOT NULL AND product_id IS NOT NULL
