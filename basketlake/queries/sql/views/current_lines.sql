-- uses: classified_source
-- The latest version of each line in the source.
SELECT * FROM classified_source
QUALIFY row_number() OVER (PARTITION BY nu_factura, nu_item_factura ORDER BY ts_movimiento DESC NULLS FIRST) = 1
