-- uses: current_lines=landed_lines, gate, dim_product, dim_calendar
SELECT l.* EXCLUDE (ingestion_date) REPLACE (
         fc_movimiento::TIMESTAMP AS fc_movimiento, ct_facturada_signo::DOUBLE AS ct_facturada_signo,
         vr_neto_factura_posicion_signo::DOUBLE AS vr_neto_factura_posicion_signo,
         vr_venta_soles_sin_flete::DOUBLE AS vr_venta_soles_sin_flete),
       c.nm_nombre_1 AS client_nm_nombre_1, c.nm_cliente_2 AS client_nm_cliente_2, c.ds_ciudad AS client_ds_ciudad,
       c.cd_region AS client_cd_region, c.cd_pais AS client_cd_pais,
       r.nm_nombre_1 AS recipient_nm_nombre_1, r.nm_cliente_2 AS recipient_nm_cliente_2,
       r.ds_ciudad AS recipient_ds_ciudad,
       r.cd_region AS recipient_cd_region, r.cd_pais AS recipient_cd_pais,
       ds_texto_breve_material AS product_ds_texto_breve_material, cd_tipo_material AS product_cd_tipo_material,
       cd_grupo_mercancias AS product_cd_grupo_mercancias, nm_marca AS product_nm_marca,
       cd_jerarquia_nivel_1 AS product_cd_jerarquia_nivel_1, ds_jerarquia_nivel_1 AS product_ds_jerarquia_nivel_1,
       cd_jerarquia_nivel_2 AS product_cd_jerarquia_nivel_2, ds_jerarquia_nivel_2 AS product_ds_jerarquia_nivel_2,
       cd_jerarquia_nivel_3 AS product_cd_jerarquia_nivel_3, ds_jerarquia_nivel_3 AS product_ds_jerarquia_nivel_3,
       is_weekend, is_holiday, holiday_name
FROM current_lines l
LEFT JOIN clientes c ON c.cd_numero_cliente = l.cd_solicitante
LEFT JOIN destinatarios r ON r.cd_destinatario_mercancia = l.cd_destinatario_mercancia
LEFT JOIN dim_product p ON p.cd_numero_material = l.cd_numero_material
LEFT JOIN dim_calendar d ON d.date = l.fc_movimiento
WHERE (SELECT passed FROM gate)
