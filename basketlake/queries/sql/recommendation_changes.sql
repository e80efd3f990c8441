-- uses: landed_recommendations, customer_recommendations
WITH compared AS (
  SELECT customer_id, recommended_product_id, o.recommendation_rank AS old_rank, n.recommendation_rank AS new_rank
  FROM landed_recommendations o FULL JOIN customer_recommendations n USING (customer_id, recommended_product_id))
SELECT c.customer_id, recommended_product_id,
       CASE WHEN old_rank IS NULL THEN 'added' WHEN new_rank IS NOT NULL THEN 'moved'
            WHEN h.product_id IS NOT NULL THEN 'bought' ELSE 'dropped' END AS change_type, old_rank, new_rank
FROM compared c LEFT JOIN holdings h ON h.customer_id = c.customer_id AND h.product_id = recommended_product_id
WHERE old_rank IS DISTINCT FROM new_rank
