-- uses: applying_rules
WITH ages AS (SELECT customer_id, product_id AS supporting_product_id,
                     ((SELECT max(date) FROM sale_lines) - max(date))::INT AS age_days
              FROM sale_lines WHERE date IS NOT NULL GROUP BY 1, 2),
best AS (
  SELECT customer_id, recommended_product_id, supporting_product_id, age_days,
         score * pow(0.5, age_days / 180) AS weighted
  FROM applying_rules JOIN ages USING (customer_id, supporting_product_id)
  QUALIFY row_number() OVER (PARTITION BY customer_id, recommended_product_id
                             ORDER BY round(weighted, 9) DESC, supporting_product_id) = 1)
SELECT customer_id, recommended_product_id,
       row_number() OVER (PARTITION BY customer_id
                          ORDER BY round(weighted, 9) DESC, recommended_product_id)::INT AS recommendation_rank,
       weighted AS score, supporting_product_id, age_days
FROM best QUALIFY recommendation_rank <= 10
