-- uses: current_lines
SELECT depth::INT AS depth, if(depth >= 1, cd_jerarquia_nivel_1, NULL) AS level_1,
       if(depth >= 2, cd_jerarquia_nivel_2, NULL) AS level_2,
       if(depth >= 3, cd_jerarquia_nivel_3, NULL) AS level_3,
       coalesce(sum(vr_venta_soles_sin_flete) FILTER (movement_type = 'sale'), 0)::DOUBLE AS sale_revenue,
       coalesce(sum(abs(vr_venta_soles_sin_flete)) FILTER (movement_type = 'return'), 0)::DOUBLE AS returned_revenue,
       returned_revenue / nullif(sale_revenue, 0) AS return_rate,
       count(DISTINCT cd_solicitante) FILTER (movement_type = 'sale') AS customer_count
FROM current_lines LEFT JOIN jerarquia USING (cd_numero_material), range(4) AS depths(depth) GROUP BY 1, 2, 3, 4
