-- uses: current_lines
-- The current lines of type sale, under the names that the analyses use.
SELECT nu_factura AS invoice_id, fc_movimiento AS date, ts_movimiento AS posted_at, cd_solicitante AS customer_id,
       cd_destinatario_mercancia AS recipient_id, cd_numero_material AS product_id, cd_canal_distribucion AS channel,
       ct_facturada_signo AS quantity, vr_venta_soles_sin_flete AS revenue
FROM current_lines WHERE movement_type = 'sale'
