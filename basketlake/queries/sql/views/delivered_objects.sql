-- Each delivered record with its JSON object, or null if it has none.
SELECT *, CASE WHEN json_valid(payload) THEN CASE
       WHEN json_type(payload) = 'OBJECT' THEN payload::JSON END END AS object
FROM ventas_json
