-- uses: sale_lines
WITH purchases AS (SELECT customer_id, invoice_id, min(date) AS date, list(DISTINCT product_id) AS products
                   FROM sale_lines
                   WHERE customer_id IS NOT NULL AND product_id IS NOT NULL AND date IS NOT NULL GROUP BY 1, 2),
steps AS (SELECT customer_id, products,
                 lead(products) OVER (PARTITION BY customer_id ORDER BY date, invoice_id) AS following
          FROM purchases QUALIFY following IS NOT NULL),
held AS (SELECT *, unnest(products) AS product_id FROM steps),
moves AS (SELECT *, unnest(following) AS next_product_id FROM held)
SELECT product_id, next_product_id, count(*) AS step_count, count(*) / occasions AS confidence,
       count(DISTINCT customer_id) AS customer_count
FROM moves JOIN (SELECT product_id, count(*) AS occasions FROM held GROUP BY 1) USING (product_id)
WHERE NOT list_contains(products, next_product_id)
GROUP BY product_id, next_product_id, occasions HAVING count(*) >= 2 AND count(*) * 100 >= occasions
