-- uses: holdings=recipient_holdings, customer_recommendations
WITH served AS (SELECT DISTINCT recipient_id, customer_id FROM sale_lines),
owned AS (SELECT DISTINCT customer_id, product_id FROM sale_lines)
SELECT r.customer_id AS recipient_id, recommended_product_id, recommendation_rank, score, supporting_product_id,
       EXISTS (SELECT 1 FROM served JOIN owned USING (customer_id)
               WHERE served.recipient_id = r.customer_id
                 AND owned.product_id = r.recommended_product_id) AS bought_elsewhere
FROM customer_recommendations r
