-- uses: sale_lines, dim_product
SELECT date::TIMESTAMP AS date, customer_id, product_id, ds_jerarquia_nivel_1 AS category,
       coalesce(sum(quantity), 0)::DOUBLE AS quantity, coalesce(sum(revenue), 0)::DOUBLE AS revenue,
       count(DISTINCT invoice_id) AS invoice_count
FROM sale_lines LEFT JOIN dim_product ON product_id = cd_numero_material GROUP BY 1, 2, 3, 4
