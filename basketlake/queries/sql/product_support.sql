-- uses: sale_lines
SELECT product_id, count(DISTINCT invoice_id) AS invoice_count,
       (SELECT count(DISTINCT invoice_id) FROM sale_lines) AS total_invoices,
       count(DISTINCT invoice_id) / (SELECT count(DISTINCT invoice_id) FROM sale_lines) AS support,
       count(DISTINCT customer_id) AS customer_count
FROM sale_lines WHERE product_id IS NOT NULL GROUP BY product_id
