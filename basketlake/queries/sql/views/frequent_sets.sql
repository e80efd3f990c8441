-- uses: sale_lines
-- Every set of products, single ones too, on three or more invoices and a thousandth of all.
WITH RECURSIVE total AS (SELECT count(DISTINCT invoice_id) AS n FROM sale_lines),
items AS (SELECT * FROM (SELECT DISTINCT invoice_id, product_id FROM sale_lines WHERE product_id IS NOT NULL), total
          QUALIFY count(*) OVER (PARTITION BY product_id) >= greatest(3, n / 1000)),
occurrences AS (
  SELECT invoice_id, [product_id] AS products, product_id AS last_product FROM items
  UNION ALL
  SELECT o.invoice_id, list_append(o.products, i.product_id), i.product_id
  FROM occurrences o JOIN items i ON i.invoice_id = o.invoice_id AND i.product_id > o.last_product
  QUALIFY count(*) OVER (PARTITION BY o.products, i.product_id) >= greatest(3, n / 1000))
SELECT products, count(*) AS invoice_count, n FROM occurrences, total GROUP BY ALL
