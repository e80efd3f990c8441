-- uses: classified_source
-- The current lines that a backtest trains on.
SELECT * FROM classified_source
QUALIFY row_number() OVER (PARTITION BY nu_factura, nu_item_factura ORDER BY ts_movimiento DESC NULLS FIRST) = 1
    AND fc_movimiento < '2025-07-01'
