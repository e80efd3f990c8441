-- uses: classified_source, main_cursor
-- The versions after the main cursor.
SELECT s.* FROM classified_source s, main_cursor WHERE cursor_at IS NULL OR ts_movimiento > cursor_at
