-- One row with the position of the main cursor, null if it has none.
SELECT max(last_processed_at) AS cursor_at FROM cursores WHERE pipeline_name = 'lake_main'
