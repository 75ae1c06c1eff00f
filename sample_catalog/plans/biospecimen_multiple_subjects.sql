WITH d AS (SELECT NULLIF(biospecimen_id, '') AS b, NULLIF(subject_id, '') AS s FROM records)
SELECT b AS biospecimen_id, list_sort(list_distinct(list(s))) AS subject_ids, count(*) AS n_records
FROM d WHERE b IS NOT NULL GROUP BY b HAVING count(DISTINCT s) >= 2
