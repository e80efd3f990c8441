WITH snapshots AS (SELECT _ingested_at, row_number() OVER (ORDER BY _ingested_at) AS number
                   FROM (SELECT DISTINCT _ingested_at FROM clientes_bronze)),
states AS (SELECT DISTINCT cd_numero_cliente AS customer_id, _ingested_at, number, nm_nombre_1, ds_ciudad, cd_region,
                  ds_direccion
           FROM clientes_bronze JOIN snapshots USING (_ingested_at)),
islands AS (SELECT *, number - row_number() OVER (
                        PARTITION BY customer_id, nm_nombre_1, ds_ciudad, cd_region, ds_direccion
                        ORDER BY number) AS island
            FROM states),
stretches AS (SELECT customer_id, nm_nombre_1, ds_ciudad, cd_region, ds_direccion, island,
                     min(_ingested_at) AS valid_from, max(number) AS last_number
              FROM islands GROUP BY ALL)
SELECT customer_id, valid_from, _ingested_at AS valid_to, _ingested_at IS NULL AS is_current, nm_nombre_1, ds_ciudad,
       cd_region, ds_direccion
FROM stretches LEFT JOIN snapshots ON number = last_number + 1
