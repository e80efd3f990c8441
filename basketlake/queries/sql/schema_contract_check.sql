-- uses: delivered_objects
WITH declared AS (SELECT column_name, column_type FROM (DESCRIBE ventas)),
fields AS (SELECT file_name, column_name, column_type, json_type(object, '$.' || column_name) AS found,
                  json_extract_string(object, '$.' || column_name) AS text
           FROM delivered_objects, declared WHERE object IS NOT NULL),
problems AS (
  SELECT file_name, '*' AS column_name, 'unreadable' AS problem FROM delivered_objects WHERE object IS NULL
  UNION ALL
  SELECT *, 'unexpected' FROM (SELECT file_name, unnest(json_keys(object)) AS name FROM delivered_objects)
  WHERE name NOT IN (SELECT column_name FROM declared)
  UNION ALL
  SELECT file_name, column_name, if(found IS NULL, 'missing', 'wrong_type') FROM fields
  WHERE found IS NULL OR found <> 'NULL' AND NOT CASE
    WHEN column_type = 'VARCHAR' THEN found = 'VARCHAR'
    WHEN column_type = 'BIGINT' THEN found IN ('BIGINT', 'UBIGINT')
    WHEN column_type = 'DATE' THEN regexp_full_match(text, '\d{4}-\d\d-\d\d') AND try_cast(text AS DATE) IS NOT NULL
    WHEN column_type = 'TIMESTAMP' THEN regexp_matches(text, '^\d{4}-\d\d-\d\d[T ]\d\d:\d\d')
      AND try_cast(text AS TIMESTAMP) IS NOT NULL
    ELSE found IN ('BIGINT', 'UBIGINT', 'DOUBLE') END)
SELECT *, count(*) AS record_count FROM problems GROUP BY 1, 2, 3
