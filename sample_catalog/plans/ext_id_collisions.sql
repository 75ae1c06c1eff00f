WITH d AS (
  SELECT DISTINCT NULLIF(biospecimen_id, '') AS b, NULLIF(ext_biospecimen_id, '') AS e FROM records
  WHERE NULLIF(biospecimen_id, '') IS NOT NULL AND NULLIF(ext_biospecimen_id, '') IS NOT NULL)
SELECT 'ext_to_many' AS kind, e AS id, list_sort(list(b)) AS linked FROM d GROUP BY e HAVING count(*) >= 2
UNION ALL
SELECT 'biospecimen_to_many' AS kind, b AS id, list_sort(list(e)) AS linked FROM d GROUP BY b HAVING count(*) >= 2
