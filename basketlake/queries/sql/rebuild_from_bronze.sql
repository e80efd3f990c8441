-- uses: current_lines=landed_lines, gate, product_pairs
SELECT * FROM product_pairs WHERE (SELECT passed FROM gate)
