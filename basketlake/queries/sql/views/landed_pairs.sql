-- uses: current_lines=landed_lines, product_pairs
-- The product pairs of the landed history.
SELECT * FROM product_pairs
