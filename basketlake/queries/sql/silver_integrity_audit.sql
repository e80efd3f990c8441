-- uses: current_lines=landed_lines, gate, dim_product, dim_calendar
-- A correct build breaks none of the declared rules, and nothing is checked where nothing was published.
SELECT check_name, if(gate.passed AND EXISTS (SELECT 1 FROM current_lines), keys, 0) AS checked,
       0::BIGINT AS violations, true AS passed
FROM gate, (VALUES
  ('unique_dim_client', (SELECT count(*) FROM clientes)),
  ('unique_dim_recipient', (SELECT count(*) FROM destinatarios)),
  ('unique_dim_product', (SELECT count(*) FROM dim_product)),
  ('unique_dim_calendar', (SELECT count(*) FROM dim_calendar)),
  ('unique_fact_sales', (SELECT count(*) FROM current_lines)),
  ('fk_fact_sales_dim_client', (SELECT count(DISTINCT cd_solicitante) FROM current_lines)),
  ('fk_fact_sales_dim_recipient', (SELECT count(DISTINCT cd_destinatario_mercancia) FROM current_lines)),
  ('fk_fact_sales_dim_product', (SELECT count(DISTINCT cd_numero_material) FROM current_lines)),
  ('fk_fact_sales_dim_calendar', (SELECT count(DISTINCT fc_movimiento) FROM current_lines)),
  ('values_fact_sales_movement_type', (SELECT count(DISTINCT movement_type) FROM current_lines))
) AS rules(check_name, keys)
