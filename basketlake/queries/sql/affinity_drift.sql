-- uses: market_lines=yearly_lines, pair_counts
SELECT product_a, product_b,
       CASE WHEN o.eligible AND n.eligible THEN 'held' WHEN n.eligible THEN 'appeared' ELSE 'faded' END AS status,
       coalesce(o.t, 0) AS together_2024, coalesce(n.t, 0) AS together_2025, o.lift AS lift_2024, n.lift AS lift_2025
FROM (SELECT * FROM pair_counts WHERE market = 2024) o
FULL JOIN (SELECT * FROM pair_counts WHERE market = 2025) n USING (product_a, product_b)
WHERE o.eligible OR n.eligible
