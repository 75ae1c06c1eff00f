WITH d AS (SELECT NULLIF(assay_material_id, '') AS a, NULLIF(biospecimen_id, '') AS b FROM records)
SELECT a AS assay_material_id, list_sort(list_distinct(list(b))) AS biospecimen_ids, count(*) AS n_records
FROM d WHERE a IS NOT NULL GROUP BY a HAVING count(DISTINCT b) >= 2
