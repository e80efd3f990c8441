-- uses: sale_lines
-- One market per hierarchy depth, with group codes in place of products.
SELECT unnest([1, 2, 3]) AS market, invoice_id,
       unnest([cd_jerarquia_nivel_1, cd_jerarquia_nivel_2, cd_jerarquia_nivel_3]) AS product_id
FROM sale_lines LEFT JOIN jerarquia ON cd_numero_material = sale_lines.product_id
