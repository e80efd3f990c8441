WITH files AS (
  SELECT *, CASE WHEN json_valid(payload) THEN CASE
         WHEN json_type(payload) = 'ARRAY' THEN json_extract(payload, '$[*]') END END AS items
  FROM feriados_json),
entries AS (SELECT file_name, country_code, holiday_year, unnest(items) AS e, generate_subscripts(items, 1) AS place
            FROM files),
typed AS (
  SELECT *, CASE WHEN regexp_full_match(e ->> 'date',
                                        '\d{4}-\d{2}-\d{2}') THEN try_cast(e ->> 'date' AS DATE) END AS date,
         e ->> 'name' AS name
  FROM entries)
SELECT country_code, date,
       CASE WHEN json_type(e, '$.localName') = 'VARCHAR' THEN e ->> 'localName' END AS localName, name,
       CASE WHEN json_type(e, '$.countryCode') = 'VARCHAR' THEN e ->> 'countryCode' END AS countryCode,
       CASE WHEN json_type(e, '$.global') = 'BOOLEAN' THEN (e ->> 'global') = 'true' END AS "global",
       CASE WHEN json_type(e, '$.counties') = 'ARRAY' THEN json_extract_string(e, '$.counties[*]') END AS counties
FROM typed WHERE file_name NOT IN (SELECT file_name FROM typed WHERE date IS NULL OR name IS NULL)
QUALIFY row_number() OVER (PARTITION BY country_code, date, name ORDER BY holiday_year, place, file_name) = 1
