-- uses: landed_pairs, current_lines=merged_lines, product_pairs
SELECT product_a, product_b, coalesce(o.invoices_together, 0) AS together_before,
       coalesce(n.invoices_together, 0) AS together_after, n.support, n.lift
FROM product_pairs n FULL JOIN landed_pairs o USING (product_a, product_b)
WHERE n.invoices_together IS DISTINCT FROM o.invoices_together
