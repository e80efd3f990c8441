-- uses: customer_360
SELECT cd_region AS region, count(*) AS customer_count, count(customer_id) AS buyer_count,
       count(*) FILTER (recommended_products_count > 0) AS covered_count,
       coalesce(sum(recommended_products_count), 0)::BIGINT AS recommendation_count,
       covered_count / nullif(buyer_count, 0) AS coverage
FROM clientes LEFT JOIN customer_360 ON customer_id = cd_numero_cliente GROUP BY 1
