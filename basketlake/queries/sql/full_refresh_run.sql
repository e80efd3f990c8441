-- uses: gate, sales_holidays, dim_product, dim_calendar, sales_summary, product_pairs, customer_recommendations, customer_360
SELECT * FROM (VALUES
  ('bronze', 'clientes', (SELECT count(*) FROM clientes)),
  ('bronze', 'destinatarios', (SELECT count(*) FROM destinatarios)),
  ('bronze', 'productos', (SELECT count(*) FROM productos)),
  ('bronze', 'jerarquia', (SELECT count(*) FROM jerarquia)),
  ('bronze', 'ventas', (SELECT count(*) FROM ventas)),
  ('bronze', 'feriados', (SELECT count(*) FROM sales_holidays)),
  ('silver', 'dim_client', (SELECT count(*) FROM clientes)),
  ('silver', 'dim_recipient', (SELECT count(*) FROM destinatarios)),
  ('silver', 'dim_product', (SELECT count(*) FROM dim_product)),
  ('silver', 'dim_calendar', (SELECT count(*) FROM dim_calendar)),
  ('silver', 'fact_sales', (SELECT count(*) FROM current_lines)),
  ('gold', 'sales_summary', (SELECT count(*) FROM sales_summary)),
  ('gold', 'product_pairs', (SELECT count(*) FROM product_pairs)),
  ('gold', 'recommendations', (SELECT count(*) FROM customer_recommendations)),
  ('gold', 'customer_360', (SELECT count(*) FROM customer_360))) AS written(layer, dataset, row_count)
WHERE EXISTS (SELECT 1 FROM ventas) AND (layer = 'bronze' OR (SELECT passed FROM gate))
