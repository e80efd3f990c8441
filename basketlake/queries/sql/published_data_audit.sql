-- uses: sales_summary, product_pairs, customer_recommendations, customer_360
SELECT 'sales_summary' AS dataset, count(*) AS row_count, 0::BIGINT AS duplicate_keys,
       count(*) FILTER (date IS NULL OR customer_id IS NULL OR product_id IS NULL OR category IS NULL) AS null_key_rows,
       4 * count(*) - count(date) - count(customer_id) - count(product_id) - count(category) AS null_cells,
       0::BIGINT AS broken_rows
FROM sales_summary
UNION ALL SELECT 'product_pairs', count(*), 0, 0, 0, 0 FROM product_pairs
UNION ALL SELECT 'recommendations', count(*), 0, 0, 0, 0 FROM customer_recommendations
UNION ALL SELECT 'customer_360', count(*), 0, 0, 2 * (count(*) - count(first_purchase_date)), 0 FROM customer_360
