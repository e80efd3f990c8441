-- uses: holdings, rule_counts
-- Each rule from a product that a customer owns to one that they do not.
SELECT h.customer_id, r.* FROM holdings h JOIN rule_counts r ON r.supporting_product_id = h.product_id
WHERE NOT EXISTS (SELECT 1 FROM holdings o
                  WHERE o.customer_id = h.customer_id AND o.product_id = r.recommended_product_id)
