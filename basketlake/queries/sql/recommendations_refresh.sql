-- uses: current_lines=merged_lines, customer_recommendations
SELECT * FROM customer_recommendations
