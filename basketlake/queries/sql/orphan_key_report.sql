-- uses: master_keys
SELECT run_id, master, orphan_key, count(*) AS row_count, count(DISTINCT nu_factura) AS invoice_count
FROM (SELECT _pipeline_run_id AS run_id, nu_factura, unnest(['clientes', 'destinatarios', 'productos']) AS master,
             unnest([cd_solicitante, cd_destinatario_mercancia, cd_numero_material]) AS orphan_key
      FROM ventas_bronze) ANTI JOIN master_keys USING (master, orphan_key)
WHERE orphan_key IS NOT NULL GROUP BY 1, 2, 3
