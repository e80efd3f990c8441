-- uses: delivered_objects
WITH texts AS (
  SELECT record_id, object, nullif(trim(object ->> 'nu_item_factura'), '') AS item,
         nullif(trim(object ->> 'fc_movimiento'), '') AS day,
         nullif(trim(object ->> 'ts_movimiento'), '') AS moment,
         [nullif(trim(object ->> 'ct_facturada_signo'), ''),
          nullif(trim(object ->> 'vr_neto_factura_posicion_signo'), ''),
          nullif(trim(object ->> 'vr_venta_soles_sin_flete'), '')] AS amounts
  FROM delivered_objects),
converted AS (
  SELECT *, object ->> 'nu_factura' AS invoice,
         CASE WHEN regexp_full_match(item, '[+-]?\d+') THEN try_cast(item AS BIGINT) END AS item_value,
         CASE WHEN regexp_full_match(day, '\d{4}-\d\d-\d\d') THEN try_cast(day AS DATE) END AS day_value,
         CASE WHEN regexp_matches(moment, '^\d{4}-\d\d-\d\d[T ]\d\d:\d\d')
              THEN make_timestamp(epoch_us(try_cast(moment || if(regexp_matches(moment, ':\d\d(\.\d+)?(Z|[+-][\d:]+)$'),
                  '', 'Z') AS TIMESTAMPTZ)))
         END AS moment_value,
         [CASE WHEN regexp_full_match(a, '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?') AND isfinite(try_cast(a AS DOUBLE))
               THEN try_cast(a AS DOUBLE) END FOR a IN amounts] AS amount_values
  FROM texts),
judged AS (
  SELECT *, CASE WHEN object IS NULL THEN 'unreadable'
                 WHEN (item IS NULL) <> (item_value IS NULL) OR (day IS NULL) <> (day_value IS NULL)
                      OR (moment IS NULL) <> (moment_value IS NULL)
                      OR list_count(amounts) <> list_count(amount_values) THEN 'bad_value'
                 WHEN invoice IS NULL OR item_value IS NULL THEN 'missing_key' END AS error
  FROM converted)
SELECT record_id, error, typed.* EXCLUDE (id)
FROM judged LEFT JOIN (
  SELECT record_id AS id, invoice AS nu_factura, item_value AS nu_item_factura, day_value AS fc_movimiento,
         moment_value AS ts_movimiento,
         object ->> 'cd_solicitante' AS cd_solicitante,
         object ->> 'cd_destinatario_mercancia' AS cd_destinatario_mercancia,
         object ->> 'cd_numero_material' AS cd_numero_material, amount_values[1] AS ct_facturada_signo,
         amount_values[2] AS vr_neto_factura_posicion_signo, amount_values[3] AS vr_venta_soles_sin_flete
  FROM judged WHERE error IS NULL) typed ON id = record_id
