-- uses: customer_recommendations
SELECT recommendation_count, count(*) AS customer_count
FROM (SELECT count(*)::INT AS recommendation_count FROM customer_recommendations GROUP BY customer_id) GROUP BY 1
