-- uses: landed_recommendations, sale_lines
SELECT r.customer_id, recommended_product_id, recommendation_rank, min(date) AS first_purchase_date,
       count(DISTINCT invoice_id) AS invoice_count
FROM landed_recommendations r JOIN sale_lines l ON l.customer_id = r.customer_id AND product_id = recommended_product_id
GROUP BY 1, 2, 3
