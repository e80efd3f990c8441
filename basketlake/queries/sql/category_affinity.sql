-- uses: market_lines=category_lines, pair_counts
SELECT market AS depth, product_a AS code_a, product_b AS code_b, t AS invoices_together, t / n AS support,
       t / na AS confidence_a_to_b, t / nb AS confidence_b_to_a, lift
FROM pair_counts
