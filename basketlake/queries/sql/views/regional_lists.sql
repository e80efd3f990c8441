-- uses: gate, dim_product, customer_recommendations
-- The recommendations per region and category that a publication of the current lines holds, if it succeeds.
SELECT cd_region AS region, ds_jerarquia_nivel_1 AS category, count(*) AS recommendation_count,
       count(DISTINCT customer_id) AS customer_count, sum(score) AS total_score
FROM customer_recommendations
LEFT JOIN clientes ON customer_id = cd_numero_cliente
LEFT JOIN dim_product ON recommended_product_id = cd_numero_material
WHERE (SELECT passed FROM gate) GROUP BY 1, 2
