-- uses: applying_rules
-- The best applying rule per customer and recommended product.
SELECT *, count(*) OVER (PARTITION BY customer_id, recommended_product_id) AS rule_count FROM applying_rules
QUALIFY row_number() OVER (PARTITION BY customer_id, recommended_product_id
                           ORDER BY round(score, 9) DESC, supporting_product_id) = 1
