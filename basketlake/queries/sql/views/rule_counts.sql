-- uses: pair_counts
-- The directed rules of each market under the default thresholds.
SELECT *, t / n AS support, t / na AS confidence, t / na * lift * ln(1 + t) AS score
FROM (SELECT market, product_a AS supporting_product_id, product_b AS recommended_product_id, t, na, nb, n, lift
      FROM pair_counts WHERE eligible
      UNION ALL
      SELECT market, product_b, product_a, t, nb, na, n, lift FROM pair_counts WHERE eligible)
WHERE t * 100 >= na
