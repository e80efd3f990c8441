SELECT DISTINCT p._ingested_at AS snapshot_at, p.cd_numero_material AS product_id,
       if(h.cd_numero_material IS NULL, 'no_hierarchy', 'code_mismatch') AS problem,
       cd_jerarquia_productos AS product_code, cd_jerarquia_completa AS hierarchy_code
FROM productos_bronze p LEFT JOIN jerarquia h ON h.cd_numero_material = p.cd_numero_material
WHERE h.cd_numero_material IS NULL OR cd_jerarquia_productos <> cd_jerarquia_completa
