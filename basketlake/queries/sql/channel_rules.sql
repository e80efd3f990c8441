-- uses: rules_per_channel, product_pairs
SELECT market AS channel, supporting_product_id, recommended_product_id, t AS invoices_together, r.support, confidence,
       r.lift,
       p.lift AS overall_lift
FROM rules_per_channel r JOIN product_pairs p
  ON product_a = least(supporting_product_id, recommended_product_id)
    AND product_b = greatest(supporting_product_id, recommended_product_id)
