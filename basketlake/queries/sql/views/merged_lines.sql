-- uses: landed_lines, increment
-- The current lines after the increment has been landed on top of the history.
SELECT * FROM (SELECT *, 0 AS arrival FROM landed_lines UNION ALL BY NAME SELECT *, 1 AS arrival FROM increment)
QUALIFY row_number() OVER (PARTITION BY nu_factura, nu_item_factura
                           ORDER BY ts_movimiento DESC NULLS FIRST, arrival DESC) = 1
