-- uses: typed_sales_load, master_keys
SELECT master, orphan_key, count(*) AS record_count, min(received_at) AS first_seen, max(received_at) AS last_seen
FROM (SELECT received_at, unnest(['clientes', 'destinatarios', 'productos']) AS master,
             unnest([cd_solicitante, cd_destinatario_mercancia, cd_numero_material]) AS orphan_key
      FROM typed_sales_load JOIN ventas_json USING (record_id)) ANTI JOIN master_keys USING (master, orphan_key)
WHERE orphan_key IS NOT NULL GROUP BY 1, 2
