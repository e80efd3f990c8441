-- uses: gate, dim_product, dim_calendar, sales_summary, product_pairs, customer_recommendations, customer_360
-- The rows of each dataset that a publication of the current lines holds, if it succeeds.
SELECT * FROM (VALUES
  ('silver', 'dim_client', (SELECT count(*) FROM clientes)),
  ('silver', 'dim_recipient', (SELECT count(*) FROM destinatarios)),
  ('silver', 'dim_product', (SELECT count(*) FROM dim_product)),
  ('silver', 'dim_calendar', (SELECT count(*) FROM dim_calendar)),
  ('silver', 'fact_sales', (SELECT count(*) FROM current_lines)),
  ('gold', 'sales_summary', (SELECT count(*) FROM sales_summary)),
  ('gold', 'product_pairs', (SELECT count(*) FROM product_pairs)),
  ('gold', 'recommendations', (SELECT count(*) FROM customer_recommendations)),
  ('gold', 'customer_360', (SELECT count(*) FROM customer_360))) AS written(layer, dataset, rows_published)
WHERE EXISTS (SELECT 1 FROM current_lines) AND (SELECT passed FROM gate)
