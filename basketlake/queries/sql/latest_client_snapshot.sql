SELECT DISTINCT * EXCLUDE (_ingested_at, _pipeline_run_id, _source_system, _source_table, _extract_type,
                           _watermark_value, ingestion_date) FROM clientes_bronze
WHERE _ingested_at = (SELECT max(_ingested_at) FROM clientes_bronze)
