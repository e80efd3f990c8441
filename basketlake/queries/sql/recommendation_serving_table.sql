-- uses: customer_recommendations
SELECT customer_id, nm_nombre_1 AS customer_name,
       list(recommended_product_id ORDER BY recommendation_rank) AS product_ids,
       list(coalesce(r.ds_texto_breve_material, '') ORDER BY recommendation_rank) AS product_texts,
       list(supporting_product_id ORDER BY recommendation_rank) AS supporting_ids,
       list(coalesce(s.ds_texto_breve_material, '') ORDER BY recommendation_rank) AS supporting_texts,
       arg_min(score, recommendation_rank) AS top_score
FROM customer_recommendations
LEFT JOIN clientes ON cd_numero_cliente = customer_id
LEFT JOIN productos r ON r.cd_numero_material = recommended_product_id
LEFT JOIN productos s ON s.cd_numero_material = supporting_product_id
GROUP BY 1, 2
