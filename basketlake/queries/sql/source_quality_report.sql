-- uses: current_lines
WITH keys AS (
  SELECT 'unique_clientes' AS check_name, count(*) AS n FROM clientes GROUP BY cd_numero_cliente
  UNION ALL SELECT 'unique_destinatarios', count(*) FROM destinatarios GROUP BY cd_destinatario_mercancia
  UNION ALL SELECT 'unique_productos', count(*) FROM productos GROUP BY cd_numero_material
  UNION ALL SELECT 'unique_jerarquia', count(*) FROM jerarquia GROUP BY cd_numero_material
  UNION ALL SELECT 'unique_ventas', count(*) FROM current_lines GROUP BY nu_factura, nu_item_factura),
cases AS (
  SELECT check_name, n > 1 AS bad FROM keys
  UNION ALL SELECT 'fk_ventas_clientes', v NOT IN (SELECT cd_numero_cliente FROM clientes)
            FROM (SELECT DISTINCT cd_solicitante AS v FROM current_lines) WHERE v IS NOT NULL
  UNION ALL SELECT 'fk_ventas_destinatarios', v NOT IN (SELECT cd_destinatario_mercancia FROM destinatarios)
            FROM (SELECT DISTINCT cd_destinatario_mercancia AS v FROM current_lines) WHERE v IS NOT NULL
  UNION ALL SELECT 'fk_ventas_productos', v NOT IN (SELECT cd_numero_material FROM productos)
            FROM (SELECT DISTINCT cd_numero_material AS v FROM current_lines) WHERE v IS NOT NULL
  UNION ALL SELECT 'fk_productos_jerarquia', v NOT IN (SELECT cd_numero_material FROM jerarquia)
            FROM (SELECT DISTINCT cd_numero_material AS v FROM productos)
  UNION ALL SELECT 'hierarchy_code', coalesce(bool_or(cd_jerarquia_productos <> cd_jerarquia_completa), false)
            FROM productos JOIN jerarquia USING (cd_numero_material) GROUP BY cd_numero_material),
names AS (
  SELECT unnest(['unique_clientes', 'unique_destinatarios', 'unique_productos', 'unique_jerarquia', 'unique_ventas',
                 'fk_ventas_clientes', 'fk_ventas_destinatarios', 'fk_ventas_productos', 'fk_productos_jerarquia',
                 'hierarchy_code']) AS check_name)
SELECT check_name, count(bad) AS checked, count(*) FILTER (bad) AS violations, violations = 0 AS passed
FROM names LEFT JOIN cases USING (check_name) GROUP BY check_name
