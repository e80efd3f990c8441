-- uses: classified_history
-- The latest version of each line in the landed history.
SELECT * FROM classified_history
QUALIFY row_number() OVER (PARTITION BY nu_factura, nu_item_factura
                           ORDER BY ts_movimiento DESC NULLS FIRST, _ingested_at DESC) = 1
