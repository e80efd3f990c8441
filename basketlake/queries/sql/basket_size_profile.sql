-- uses: sale_lines
WITH sizes AS (
  SELECT basket_size, count(*) AS invoice_count, count(*) * basket_size * (basket_size - 1) // 2 AS pair_count
  FROM (SELECT count(DISTINCT product_id)::INT AS basket_size FROM sale_lines GROUP BY invoice_id) GROUP BY 1)
SELECT *, sum(pair_count) OVER (ORDER BY basket_size DESC) / nullif(sum(pair_count) OVER (), 0) AS pair_share_from_here
FROM sizes
