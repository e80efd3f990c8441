WITH last_landed AS (SELECT max({t: ts_movimiento, invoice: nu_factura, line: nu_item_factura}) AS c
                     FROM ventas_bronze WHERE ts_movimiento IS NOT NULL)
SELECT DISTINCT ts_movimiento, nu_factura, nu_item_factura, cd_solicitante, cd_numero_material,
       vr_venta_soles_sin_flete AS revenue, coalesce(ts_movimiento = c.t, false) AS at_cursor_time
FROM ventas, last_landed
WHERE ts_movimiento IS NOT NULL AND (c IS NULL OR {t: ts_movimiento, invoice: nu_factura, line: nu_item_factura} > c)
