-- uses: pair_counts
SELECT product_a, product_b, t AS invoices_together, na * nb / n AS expected_together, lift,
       n * (t * n - na * nb) * (t * n - na * nb) / (na * nb * (n - na) * (n - nb)) AS chi_square
FROM pair_counts
WHERE t >= 5 AND t * n > na * nb
  AND 100 * n * (t * n - na * nb) * (t * n - na * nb) >= 1083 * na * nb * (n - na) * (n - nb)
