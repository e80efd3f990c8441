-- uses: sale_lines
SELECT h.cd_region AS region_then, c.cd_region AS region_now, count(*) AS line_count,
       count(DISTINCT customer_id) AS customer_count,
       coalesce(sum(revenue), 0)::DOUBLE AS revenue
FROM sale_lines l
ASOF LEFT JOIN (SELECT DISTINCT cd_numero_cliente, _ingested_at, cd_region FROM clientes_bronze) h
  ON h.cd_numero_cliente = l.customer_id AND l.posted_at >= h._ingested_at
LEFT JOIN clientes c ON c.cd_numero_cliente = l.customer_id
GROUP BY 1, 2
