-- uses: sale_lines, customer_recommendations
WITH products AS (
  SELECT product_id, coalesce(sum(revenue), 0)::DOUBLE / count(DISTINCT invoice_id) AS per_invoice
  FROM sale_lines GROUP BY 1),
customers AS (SELECT customer_id, coalesce(sum(revenue), 0)::DOUBLE AS total_revenue FROM sale_lines GROUP BY 1)
SELECT customer_id, count(*) AS recommendation_count, sum(confidence * per_invoice) AS list_value, total_revenue,
       list_value / nullif(total_revenue, 0) AS value_to_revenue
FROM customer_recommendations JOIN products ON product_id = recommended_product_id JOIN customers USING (customer_id)
GROUP BY customer_id, total_revenue
