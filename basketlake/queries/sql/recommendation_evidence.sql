-- uses: applying_rules, customer_recommendations
SELECT customer_id, recommended_product_id, recommendation_rank, r.supporting_product_id,
       row_number() OVER (entry ORDER BY round(r.score, 9) DESC, r.supporting_product_id)::INT AS evidence_rank,
       r.confidence, r.lift, r.score / sum(r.score) OVER entry AS score_share
FROM applying_rules r JOIN customer_recommendations USING (customer_id, recommended_product_id)
WINDOW entry AS (PARTITION BY customer_id, recommended_product_id)
