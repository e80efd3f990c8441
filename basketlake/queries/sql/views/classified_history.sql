-- Every landed version with its movement type.
SELECT *, CASE WHEN ct_facturada_signo < 0 OR vr_neto_factura_posicion_signo < 0
       OR vr_venta_soles_sin_flete < 0 THEN 'return'
               WHEN ct_facturada_signo = 0 OR vr_neto_factura_posicion_signo = 0
                 OR vr_venta_soles_sin_flete = 0 THEN 'zero_value'
               ELSE 'sale' END AS movement_type
FROM ventas_bronze
