SELECT pipeline_name AS cursor_name, last_processed_at AS old_cursor, count(nu_factura) AS pending_rows,
       coalesce(max(ts_movimiento), last_processed_at) AS new_cursor, max(ts_movimiento) IS NOT NULL AS advanced,
       (epoch_us(max(ts_movimiento)) - epoch_us(last_processed_at)) // 1000000 AS lag_seconds
FROM cursores LEFT JOIN ventas ON last_processed_at IS NULL OR ts_movimiento > last_processed_at
GROUP BY pipeline_name, last_processed_at
