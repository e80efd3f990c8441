-- uses: current_lines=lines_before_july, customer_recommendations
-- The lists that a backtest judges.
SELECT * FROM customer_recommendations
