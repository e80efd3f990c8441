-- uses: recommendations_before_july, sale_lines
WITH training AS (SELECT customer_id, product_id FROM sale_lines WHERE date < '2025-07-01' AND customer_id IS NOT NULL),
targets AS (SELECT customer_id, product_id FROM sale_lines
            WHERE date >= '2025-07-01' AND product_id IS NOT NULL AND customer_id IN (SELECT customer_id FROM training)
            EXCEPT SELECT * FROM training),
offers AS (SELECT r.customer_id, recommendation_rank, t.product_id IS NOT NULL AS hit
           FROM recommendations_before_july r
           LEFT JOIN targets t ON t.customer_id = r.customer_id AND t.product_id = recommended_product_id
           WHERE r.customer_id IN (SELECT customer_id FROM targets))
SELECT k::INT AS k, (SELECT count(DISTINCT customer_id) FROM targets) AS customer_count,
(SELECT count(*) FROM targets) AS target_count,
       count(hit) AS recommended_count, count(*) FILTER (hit) AS hit_count,
       count(DISTINCT customer_id) FILTER (hit) AS hit_customers,
       hit_count / nullif(recommended_count, 0) AS precision_at_k,
       hit_count / nullif((SELECT count(*) FROM targets), 0) AS recall_at_k
FROM range(1, 11) AS lengths(k) LEFT JOIN offers ON recommendation_rank <= k GROUP BY lengths.k
