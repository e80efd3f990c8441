-- uses: customer_recommendations, product_support
WITH ruled AS (SELECT customer_id, recommended_product_id AS product_id, recommendation_rank
               FROM customer_recommendations
               WHERE customer_id IN (SELECT cd_numero_cliente FROM clientes)),
short AS (SELECT cd_numero_cliente AS customer_id FROM clientes EXCEPT SELECT customer_id FROM ruled
          WHERE recommendation_rank = 10),
offers AS (
  SELECT customer_id, product_id, 'rule' AS origin, recommendation_rank AS place FROM ruled
  UNION ALL
  SELECT customer_id, product_id, 'best_seller', -invoice_count FROM (SELECT * FROM short, product_support)
  ANTI JOIN (SELECT * FROM holdings UNION SELECT customer_id, product_id FROM ruled) USING (customer_id, product_id))
SELECT customer_id, product_id,
       row_number() OVER (PARTITION BY customer_id ORDER BY origin DESC, place, product_id)::INT AS recommendation_rank,
       origin
FROM offers QUALIFY recommendation_rank <= 10
