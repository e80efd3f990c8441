-- uses: applying_rules
WITH settings AS (
  SELECT s::DECIMAL(5,4) AS min_support, c::DECIMAL(3,2) AS min_confidence, l::INT AS min_lift
  FROM (VALUES (0.0001), (0.001), (0.01)) a(s), (VALUES (0.01), (0.1), (0.3)) b(c), (VALUES (1), (2), (5)) d(l)),
met AS (SELECT settings.*, supporting_product_id, recommended_product_id FROM settings JOIN rule_counts
        ON t >= min_support * n::BIGINT AND t >= min_confidence * na::BIGINT AND t * n >= min_lift * na * nb),
rules AS (SELECT min_support, min_confidence, min_lift, count(*) AS rules,
                 count(DISTINCT recommended_product_id) AS products FROM met GROUP BY ALL),
reach AS (SELECT min_support, min_confidence, min_lift,
                 count(DISTINCT (customer_id, recommended_product_id)) AS opportunities,
                 count(DISTINCT customer_id) AS customers
          FROM met JOIN applying_rules USING (supporting_product_id, recommended_product_id) GROUP BY ALL)
SELECT min_support, min_confidence, min_lift, coalesce(rules.rules, 0) AS rule_count,
       coalesce(products, 0) AS product_count,
       coalesce(opportunities, 0) AS opportunity_count, coalesce(customers, 0) AS customer_count
FROM settings LEFT JOIN rules USING (min_support, min_confidence, min_lift)
LEFT JOIN reach USING (min_support, min_confidence, min_lift)
