-- uses: sale_lines
SELECT customer_id, min(date)::TIMESTAMP AS first_purchase_date, max(date)::TIMESTAMP AS last_purchase_date,
       count(DISTINCT invoice_id) AS invoice_count, count(DISTINCT product_id) AS products_purchased,
       coalesce(sum(quantity), 0)::DOUBLE AS total_quantity, coalesce(sum(revenue), 0)::DOUBLE AS total_revenue,
       total_revenue / invoice_count AS average_invoice_value
FROM sale_lines WHERE customer_id IS NOT NULL GROUP BY customer_id
