-- uses: current_lines
WITH matched AS (
  SELECT r.nu_factura, r.nu_item_factura,
         if(r.ct_facturada_signo < 0, -r.ct_facturada_signo, 0)::DECIMAL(13, 3) AS returned_quantity,
         s.nu_factura AS sale_invoice, s.nu_item_factura AS sale_item,
         (r.fc_movimiento - s.fc_movimiento)::INT AS days_to_return, s.ct_facturada_signo AS sold
  FROM (FROM current_lines WHERE movement_type = 'return') r
  LEFT JOIN (FROM current_lines WHERE movement_type = 'sale') s
    ON s.nu_documento_ventas = r.nu_documento_ventas AND s.nu_item_doc_ventas = r.nu_item_doc_ventas
   AND s.cd_numero_material = r.cd_numero_material AND s.fc_movimiento <= r.fc_movimiento
  QUALIFY row_number() OVER (PARTITION BY r.nu_factura, r.nu_item_factura
                             ORDER BY s.fc_movimiento DESC, s.nu_factura, s.nu_item_factura) = 1)
SELECT * EXCLUDE (sold), sum(returned_quantity) OVER (PARTITION BY sale_invoice, sale_item) >= sold AS fully_returned
FROM matched
