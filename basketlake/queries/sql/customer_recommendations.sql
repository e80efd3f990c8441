-- uses: best_rules
SELECT customer_id, recommended_product_id,
       row_number() OVER (PARTITION BY customer_id
                          ORDER BY round(score, 9) DESC, recommended_product_id)::INT AS recommendation_rank,
       score, supporting_product_id, support, confidence, lift, TIMESTAMP '2026-01-01' AS generated_at
FROM best_rules QUALIFY recommendation_rank <= 10
