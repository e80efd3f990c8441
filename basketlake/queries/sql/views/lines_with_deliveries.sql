-- uses: delivered_lines, landed_lines
-- The current lines of the landed history, with the published deliveries added or in their place.
WITH admitted AS (SELECT * FROM delivered_lines WHERE status = 'published')
SELECT * FROM admitted
UNION ALL BY NAME SELECT * FROM landed_lines ANTI JOIN admitted USING (nu_factura, nu_item_factura)
