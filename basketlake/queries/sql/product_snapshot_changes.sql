WITH snapshots AS (SELECT _ingested_at AS earlier, lead(_ingested_at) OVER (ORDER BY _ingested_at) AS snapshot_at
                   FROM (SELECT DISTINCT _ingested_at FROM productos_bronze)),
o AS (SELECT DISTINCT snapshot_at, p.* FROM productos_bronze p JOIN snapshots ON _ingested_at = earlier
      WHERE snapshot_at IS NOT NULL),
n AS (SELECT DISTINCT snapshot_at, p.* FROM productos_bronze p JOIN snapshots ON _ingested_at = snapshot_at),
compared AS (
  SELECT snapshot_at, cd_numero_material AS product_id,
         CASE WHEN o._ingested_at IS NULL THEN 'insert' WHEN n._ingested_at IS NULL THEN 'delete'
           ELSE 'update' END AS change_type,
         concat_ws(',',
           if(o.cd_grupo_mercancias IS DISTINCT FROM n.cd_grupo_mercancias, 'cd_grupo_mercancias', NULL),
           if(o.cd_jerarquia_productos IS DISTINCT FROM n.cd_jerarquia_productos, 'cd_jerarquia_productos', NULL),
           if(o.cd_tipo_material IS DISTINCT FROM n.cd_tipo_material, 'cd_tipo_material', NULL),
           if(o.cd_unidad_medida_basica IS DISTINCT FROM n.cd_unidad_medida_basica, 'cd_unidad_medida_basica', NULL),
           if(o.ct_peso_bruto IS DISTINCT FROM n.ct_peso_bruto, 'ct_peso_bruto', NULL),
           if(o.ct_peso_liquido IS DISTINCT FROM n.ct_peso_liquido, 'ct_peso_liquido', NULL),
           if(o.ct_volumen IS DISTINCT FROM n.ct_volumen, 'ct_volumen', NULL),
           if(o.ds_texto_breve_material IS DISTINCT FROM n.ds_texto_breve_material, 'ds_texto_breve_material', NULL),
           if(o.nm_marca IS DISTINCT FROM n.nm_marca, 'nm_marca', NULL)) AS differing
  FROM o FULL JOIN n USING (snapshot_at, cd_numero_material))
SELECT snapshot_at, product_id, change_type, if(change_type = 'update', differing, NULL) AS changed_columns
FROM compared WHERE change_type <> 'update' OR differing <> ''
