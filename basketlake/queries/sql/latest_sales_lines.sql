-- uses: landed_lines
SELECT nu_factura, nu_item_factura, fc_movimiento, ts_movimiento, cd_solicitante, cd_destinatario_mercancia,
       cd_numero_material,
       ct_facturada_signo, vr_neto_factura_posicion_signo, vr_venta_soles_sin_flete, _ingested_at, _pipeline_run_id,
       movement_type
FROM landed_lines
