-- uses: merged_lines
SELECT m.nu_factura, m.nu_item_factura, m.fc_movimiento, m.ts_movimiento, m.cd_solicitante, m.cd_numero_material,
       m.ct_facturada_signo, m.vr_venta_soles_sin_flete, m.movement_type,
       CASE WHEN arrival = 0 THEN 'kept' WHEN o.nu_factura IS NULL THEN 'inserted' ELSE 'updated' END AS action
FROM merged_lines m LEFT JOIN landed_lines o ON o.nu_factura = m.nu_factura AND o.nu_item_factura = m.nu_item_factura
