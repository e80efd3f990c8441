-- uses: stream_customer_profile, customer_recommendations
SELECT p.*, (SELECT count(*) FROM customer_recommendations r
             WHERE r.customer_id = p.customer_id) AS recommended_products_count
FROM stream_customer_profile p
