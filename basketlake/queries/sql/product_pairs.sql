-- uses: pair_counts
SELECT product_a, product_b, t AS invoices_together, t / n AS support, t / na AS confidence_a_to_b,
       t / nb AS confidence_b_to_a, lift
FROM pair_counts
