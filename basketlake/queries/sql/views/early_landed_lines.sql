-- uses: classified_history
-- The latest version of each line that was landed before 2 July 2025.
SELECT * FROM classified_history WHERE _ingested_at < TIMESTAMP '2025-07-02'
QUALIFY row_number() OVER (PARTITION BY nu_factura, nu_item_factura
                           ORDER BY ts_movimiento DESC NULLS FIRST, _ingested_at DESC) = 1
