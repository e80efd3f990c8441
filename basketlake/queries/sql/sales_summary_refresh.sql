-- uses: landed_summary, current_lines=merged_lines, sales_summary
SELECT coalesce(n.date, o.date) AS date, coalesce(n.customer_id, o.customer_id) AS customer_id,
       coalesce(n.product_id, o.product_id) AS product_id, coalesce(n.category, o.category) AS category,
       CASE WHEN o.invoice_count IS NULL THEN 'insert' WHEN n.invoice_count IS NULL THEN 'delete'
         ELSE 'update' END AS change_type,
       n.quantity, n.revenue, n.invoice_count
FROM sales_summary n FULL JOIN landed_summary o
  ON n.date IS NOT DISTINCT FROM o.date AND n.customer_id IS NOT DISTINCT FROM o.customer_id
 AND n.product_id IS NOT DISTINCT FROM o.product_id
WHERE n.quantity IS DISTINCT FROM o.quantity OR n.revenue IS DISTINCT FROM o.revenue
  OR n.invoice_count IS DISTINCT FROM o.invoice_count
