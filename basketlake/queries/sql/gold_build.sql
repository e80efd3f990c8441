-- uses: sales_summary, product_pairs, customer_recommendations, customer_360
SELECT 'sales_summary' AS dataset, count(*) AS row_count, count(DISTINCT customer_id) AS customers,
       coalesce(sum(revenue), 0)::DOUBLE AS total FROM sales_summary
UNION ALL SELECT 'product_pairs', count(*), NULL, coalesce(sum(invoices_together), 0) FROM product_pairs
UNION ALL SELECT 'recommendations', count(*), count(DISTINCT customer_id), coalesce(sum(score), 0)
FROM customer_recommendations
UNION ALL SELECT 'customer_360', count(*), count(DISTINCT customer_id), coalesce(sum(total_revenue), 0)
FROM customer_360
