-- uses: typed_sales_load, landed_lines
-- The record that counts for each delivered line, with its status.
WITH counting AS (
  SELECT t.*, coalesce(cd_solicitante NOT IN (SELECT cd_numero_cliente FROM clientes)
                       AND cd_solicitante IS NOT NULL, false)::INT
            + coalesce(cd_destinatario_mercancia NOT IN (SELECT cd_destinatario_mercancia FROM destinatarios)
                       AND cd_destinatario_mercancia IS NOT NULL, false)::INT
            + coalesce(cd_numero_material NOT IN (SELECT cd_numero_material FROM productos)
                       AND cd_numero_material IS NOT NULL, false)::INT AS unknown_references
  FROM typed_sales_load t JOIN ventas_json USING (record_id) WHERE error IS NULL
  QUALIFY row_number() OVER (PARTITION BY nu_factura, nu_item_factura
                             ORDER BY ts_movimiento DESC NULLS FIRST, received_at DESC, record_id DESC) = 1)
SELECT c.*,
       CASE WHEN unknown_references > 0 THEN 'quarantined'
            WHEN l.nu_factura IS NOT NULL
                 AND coalesce(l.ts_movimiento, 'infinity') > coalesce(c.ts_movimiento, 'infinity') THEN 'superseded'
            ELSE 'published' END AS status,
       CASE sign(least(c.ct_facturada_signo, c.vr_neto_factura_posicion_signo, c.vr_venta_soles_sin_flete))
            WHEN -1 THEN 'return' WHEN 0 THEN 'zero_value' ELSE 'sale' END AS movement_type
FROM counting c LEFT JOIN landed_lines l ON l.nu_factura = c.nu_factura AND l.nu_item_factura = c.nu_item_factura
