-- uses: early_snapshot_sizes, landed_snapshot_sizes
SELECT *, publication = max(publication) OVER () AS retained, if(retained, rows_published, 0) AS rows_retained
FROM (SELECT 1 AS publication, * FROM early_snapshot_sizes UNION ALL SELECT 2, * FROM landed_snapshot_sizes)
