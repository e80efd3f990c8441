-- The codes that each master knows.
SELECT 'clientes' AS master, cd_numero_cliente AS orphan_key FROM clientes
UNION ALL SELECT 'destinatarios', cd_destinatario_mercancia FROM destinatarios
UNION ALL SELECT 'productos', cd_numero_material FROM productos
