-- uses: sale_lines
WITH RECURSIVE shared AS (
  SELECT cd_numero_cliente AS customer_id, 'tax' AS kind, cd_cnpj AS code FROM clientes WHERE cd_cnpj <> ''
  UNION SELECT customer_id, 'recipient', recipient_id FROM sale_lines
        WHERE recipient_id IS NOT NULL AND customer_id IN (SELECT cd_numero_cliente FROM clientes)),
links AS (SELECT DISTINCT x.customer_id AS a, y.customer_id AS b FROM shared x JOIN shared y USING (kind, code)),
reached AS (
  SELECT cd_numero_cliente AS customer_id, cd_numero_cliente AS origin FROM clientes
  UNION SELECT b, origin FROM reached JOIN links ON a = customer_id WHERE origin < b),
members AS (SELECT customer_id, min(origin) AS group_id FROM reached GROUP BY 1),
profiles AS (SELECT group_id, count(DISTINCT customer_id) AS group_size, count(DISTINCT product_id) AS group_products,
                    coalesce(sum(revenue), 0)::DOUBLE AS group_revenue
             FROM members LEFT JOIN sale_lines USING (customer_id) GROUP BY 1)
SELECT * FROM members JOIN profiles USING (group_id)
