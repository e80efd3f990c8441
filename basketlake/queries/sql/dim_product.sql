SELECT * FROM productos JOIN jerarquia USING (cd_numero_material)
