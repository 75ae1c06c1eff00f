WITH keys AS (SELECT DISTINCT molecular_id AS k FROM records),
valid AS (
  SELECT p.* FROM copy_pairs p
  WHERE p.overwrite = false AND p.copy_from IN (SELECT k FROM keys) AND p.copy_to IN (SELECT k FROM keys)
    AND (SELECT count(*) FROM copy_pairs q WHERE q.copy_to = p.copy_to) = 1
    AND len(list_filter(p.annotation_types,
            lambda x: x NOT IN ('submission', 'study', 'subject', 'biospecimen', 'assaymaterial', 'genomics'))) = 0),
cols AS (SELECT column_name FROM (DESCRIBE records)),
tags AS (
  SELECT DISTINCT field_name, field_annotation FROM dictionary
  WHERE field_name IN (SELECT column_name FROM cols) AND field_name NOT IN ('molecular_id', 'redcap_data_access_group')
  UNION ALL SELECT 'molecular_id', 'id' UNION ALL SELECT 'redcap_data_access_group', 'id'),
fields AS (
  SELECT v.pair_id, v.copy_from, v.copy_to, g.field_name FROM valid v JOIN tags g
    ON g.field_annotation = 'id' OR list_contains(v.annotation_types, g.field_annotation)),
long AS (
  SELECT k, field_name, v FROM (SELECT molecular_id AS k, NULLIF(COLUMNS(*), '') FROM records) AS __u
    UNPIVOT INCLUDE NULLS (v FOR field_name IN (COLUMNS(* EXCLUDE (k)))))
SELECT f.pair_id, f.copy_to AS molecular_id, f.field_name, CASE WHEN f.field_name = 'molecular_id' THEN t.v ELSE coalesce(t.v, s.v) END AS value,
       (CASE WHEN f.field_name = 'molecular_id' THEN t.v ELSE coalesce(t.v, s.v) END) IS DISTINCT FROM t.v AS changed
FROM fields f
JOIN long s ON s.k = f.copy_from AND s.field_name = f.field_name
JOIN long t ON t.k = f.copy_to AND t.field_name = f.field_name
