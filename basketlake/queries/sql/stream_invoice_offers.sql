-- uses: typed_sales_load, rule_counts, holdings
WITH baskets AS (
  SELECT DISTINCT nu_factura, cd_solicitante AS customer_id, cd_numero_material AS product_id FROM typed_sales_load
  WHERE cd_solicitante IS NOT NULL AND cd_numero_material IS NOT NULL AND coalesce(ct_facturada_signo, 1) > 0
    AND coalesce(vr_neto_factura_posicion_signo, 1) > 0 AND coalesce(vr_venta_soles_sin_flete, 1) > 0),
best AS (
  SELECT * FROM (SELECT nu_factura, customer_id, recommended_product_id AS product_id, score, supporting_product_id
                 FROM baskets JOIN rule_counts ON supporting_product_id = baskets.product_id)
  ANTI JOIN baskets USING (nu_factura, customer_id, product_id) ANTI JOIN holdings USING (customer_id, product_id)
  QUALIFY row_number() OVER (PARTITION BY nu_factura, customer_id, product_id
                             ORDER BY round(score, 9) DESC, supporting_product_id) = 1)
SELECT nu_factura, customer_id, product_id,
       row_number() OVER (PARTITION BY nu_factura, customer_id
                          ORDER BY round(score, 9) DESC, product_id)::INT AS offer_rank,
       score, supporting_product_id
FROM best QUALIFY offer_rank <= 3
