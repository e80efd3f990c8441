-- uses: landed_lines
SELECT nu_factura, nu_item_factura, fc_movimiento, ts_movimiento, cd_solicitante, cd_numero_material,
       vr_venta_soles_sin_flete,
       _pipeline_run_id, movement_type
FROM landed_lines
