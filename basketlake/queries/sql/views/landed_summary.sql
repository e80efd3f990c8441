-- uses: current_lines=landed_lines, sales_summary
-- The daily summary of the landed history.
SELECT * FROM sales_summary
