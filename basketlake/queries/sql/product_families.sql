-- uses: pair_counts
WITH RECURSIVE strong AS (SELECT * FROM pair_counts WHERE eligible AND t * 20 >= na AND t * 20 >= nb),
links AS (SELECT product_a AS a, product_b AS b FROM strong UNION ALL SELECT product_b, product_a FROM strong),
reached AS (
  SELECT a AS product_id, a AS origin FROM links GROUP BY a HAVING a < min(b)
  UNION SELECT b, origin FROM reached JOIN links ON a = product_id WHERE origin < b),
members AS (SELECT product_id, min(origin) AS family_id FROM reached GROUP BY 1)
SELECT *, count(*) OVER (PARTITION BY family_id) AS family_size,
       (SELECT count(*) FROM links WHERE a = product_id) AS link_count FROM members
