-- uses: best_rules
SELECT customer_id, recommended_product_id, supporting_product_id, score, rule_count FROM best_rules
