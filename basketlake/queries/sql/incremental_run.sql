-- uses: current_lines=merged_lines, gate, customer_360
SELECT * FROM customer_360 WHERE (SELECT passed FROM gate) AND EXISTS (SELECT 1 FROM increment)
