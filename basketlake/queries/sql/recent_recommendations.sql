-- uses: market_lines=recent_lines, applying_rules
WITH best AS (
  SELECT * FROM applying_rules r
  WHERE EXISTS (SELECT 1 FROM market_lines l
                WHERE l.customer_id = r.customer_id AND l.product_id = r.supporting_product_id)
  QUALIFY row_number() OVER (PARTITION BY customer_id, recommended_product_id
                             ORDER BY round(score, 9) DESC, supporting_product_id) = 1)
SELECT customer_id, recommended_product_id,
       row_number() OVER (PARTITION BY customer_id
                          ORDER BY round(score, 9) DESC, recommended_product_id)::INT AS recommendation_rank,
       score, supporting_product_id
FROM best QUALIFY recommendation_rank <= 10
