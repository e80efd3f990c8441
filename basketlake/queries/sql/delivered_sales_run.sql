-- uses: current_lines=lines_with_deliveries, delivered_lines, gate
SELECT nu_factura, nu_item_factura, d.status, d.unknown_references, d.ts_movimiento,
       d.vr_venta_soles_sin_flete AS revenue, c.movement_type
FROM delivered_lines d LEFT JOIN current_lines c USING (nu_factura, nu_item_factura) WHERE (SELECT passed FROM gate)
