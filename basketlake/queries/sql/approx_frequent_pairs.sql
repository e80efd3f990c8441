-- uses: pair_counts
SELECT product_a, product_b, t AS estimated_together, n::BIGINT AS total_invoices FROM pair_counts WHERE t * 250 >= n
