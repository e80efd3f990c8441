-- uses: market_lines
-- Per market the invoices with both products (t), with each (na, nb) and in all (n).
WITH items AS (SELECT DISTINCT market, invoice_id, product_id FROM market_lines WHERE product_id IS NOT NULL),
     singles AS (SELECT market, product_id, count(*)::HUGEINT AS n FROM items GROUP BY ALL),
     totals AS (SELECT market, count(DISTINCT invoice_id)::HUGEINT AS n FROM market_lines GROUP BY ALL),
     pairs AS (SELECT x.market, x.product_id AS product_a, y.product_id AS product_b, count(*) AS t
               FROM items x JOIN items y ON x.market = y.market AND x.invoice_id = y.invoice_id
                 AND x.product_id < y.product_id
               GROUP BY ALL)
SELECT p.*, a.n AS na, b.n AS nb, totals.n AS n, (t / totals.n) / ((a.n / totals.n) * (b.n / totals.n)) AS lift,
       t >= 2 AND t * 10000 >= totals.n AND t * totals.n >= a.n * b.n AS eligible
FROM pairs p
JOIN singles a ON a.market = p.market AND a.product_id = product_a
JOIN singles b ON b.market = p.market AND b.product_id = product_b
JOIN totals ON totals.market = p.market
