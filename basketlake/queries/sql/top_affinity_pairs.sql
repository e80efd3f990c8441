-- uses: pair_counts
SELECT row_number() OVER (ORDER BY t / (na * nb) DESC, t DESC, product_a, product_b)::INT AS pair_rank, product_a,
       product_b,
       product_a || ' → ' || product_b AS pair_label, t AS invoices_together, lift
FROM pair_counts WHERE t >= 2 QUALIFY pair_rank <= 15
