-- uses: current_lines
SELECT date_trunc('month', fc_movimiento)::DATE AS month, cd_canal_distribucion AS channel, movement_type,
       count(*) AS line_count,
       count(DISTINCT nu_factura) AS invoice_count, coalesce(sum(ct_facturada_signo), 0)::DOUBLE AS quantity,
       coalesce(sum(vr_neto_factura_posicion_signo), 0)::DOUBLE AS net_amount,
       coalesce(sum(vr_venta_soles_sin_flete), 0)::DOUBLE AS revenue
FROM current_lines GROUP BY 1, 2, 3
