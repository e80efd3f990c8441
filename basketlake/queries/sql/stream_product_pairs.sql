-- uses: product_pairs
SELECT product_a, product_b, invoices_together, support, lift FROM product_pairs WHERE invoices_together >= 2
