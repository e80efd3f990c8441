WITH keys AS (
  SELECT 'ventas' AS dataset, _pipeline_run_id AS run_id, count(*) AS n, count(DISTINCT t) AS variants
  FROM ventas_bronze t GROUP BY _pipeline_run_id, nu_factura, nu_item_factura
  UNION ALL SELECT 'clientes', _pipeline_run_id, count(*), count(DISTINCT t) FROM clientes_bronze t
  GROUP BY _pipeline_run_id, cd_numero_cliente
  UNION ALL SELECT 'productos', _pipeline_run_id, count(*), count(DISTINCT t) FROM productos_bronze t
  GROUP BY _pipeline_run_id, cd_numero_material)
SELECT dataset, run_id, sum(n)::BIGINT AS row_count, count(*) AS key_count, count(*) FILTER (n > 1) AS duplicate_keys,
       count(*) FILTER (variants > 1) AS conflicting_keys
FROM keys GROUP BY 1, 2
