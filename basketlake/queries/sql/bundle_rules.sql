-- uses: frequent_sets
WITH triples AS (SELECT [p FOR p IN products IF p <> c] AS given, c, invoice_count AS t, n
                 FROM (SELECT *, unnest(products) AS c FROM frequent_sets WHERE len(products) = 3))
SELECT given[1] AS product_a, given[2] AS product_b, c AS recommended_product_id, t AS invoices_together,
       t / triples.n AS support,
       t / ab.invoice_count AS confidence, t / ab.invoice_count / (third.invoice_count / triples.n) AS lift,
       greatest(ac.invoice_count / a.invoice_count, bc.invoice_count / b.invoice_count) AS best_single_confidence
FROM triples
JOIN frequent_sets ab ON ab.products = given
JOIN frequent_sets a ON a.products = [given[1]]
JOIN frequent_sets b ON b.products = [given[2]]
JOIN frequent_sets third ON third.products = [c]
JOIN frequent_sets ac ON ac.products = list_sort([given[1], c])
JOIN frequent_sets bc ON bc.products = list_sort([given[2], c])
WHERE t * 100 >= ab.invoice_count AND t * triples.n >= ab.invoice_count * third.invoice_count
