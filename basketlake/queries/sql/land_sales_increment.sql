-- uses: increment
SELECT i.* EXCLUDE (movement_type), TIMESTAMP '2026-01-01 03:00:00' AS _ingested_at,
       '20260101T030000Z-0000abcd' AS _pipeline_run_id,
       'erp' AS _source_system, 'ventas' AS _source_table,
       if(cursor_at IS NULL, 'full', 'incremental') AS _extract_type,
       cursor_at::VARCHAR || '+00:00' AS _watermark_value, DATE '2026-01-01' AS ingestion_date
FROM increment i, main_cursor
