-- uses: frequent_sets
SELECT products, len(products)::INT AS bundle_size, invoice_count, invoice_count / n AS support,
       NOT EXISTS (SELECT 1 FROM frequent_sets l
                   WHERE len(l.products) > len(s.products) AND list_has_all(l.products, s.products)) AS is_maximal
FROM frequent_sets s WHERE len(products) >= 2
