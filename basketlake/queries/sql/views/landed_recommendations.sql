-- uses: current_lines=landed_lines, customer_recommendations
-- The lists of the landed history.
SELECT * FROM customer_recommendations
