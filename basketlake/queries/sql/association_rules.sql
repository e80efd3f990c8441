-- uses: rule_counts
SELECT supporting_product_id, recommended_product_id, t AS invoices_together, support, confidence, lift, score
FROM rule_counts
