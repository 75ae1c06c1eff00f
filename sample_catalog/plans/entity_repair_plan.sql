WITH forms(level, form) AS (VALUES
  ('subject_id', 'rep_duo'), ('subject_id', 'rep_patient'), ('subject_id', 'outcomes'),
  ('biospecimen_id', 'rep_specimen_acquisition'), ('biospecimen_id', 'biomarkersleukemia'),
  ('assay_material_id', 'rep_laboratory')),
fields AS (
  SELECT level, field_name FROM forms JOIN dictionary ON form = form_name
  UNION SELECT 'biospecimen_id', 'ext_biospecimen_id'),
cells AS (
  SELECT s, b, a, field_name, v FROM (
    SELECT nullif(subject_id, '') AS s, nullif(biospecimen_id, '') AS b, nullif(assay_material_id, '') AS a, *
    FROM records)
  UNPIVOT INCLUDE NULLS (v FOR field_name IN (COLUMNS(* EXCLUDE (s, b, a))))),
votes AS (
  SELECT level, CASE level WHEN 'subject_id' THEN s WHEN 'biospecimen_id' THEN b ELSE a END AS entity_id,
         field_name, nullif(v, '') AS v, count(*) AS n
  FROM cells JOIN fields USING (field_name) GROUP BY ALL),
best AS (
  SELECT level, entity_id, field_name, sum(n)::BIGINT AS n_records, max(n) FILTER (v IS NOT NULL) AS top
  FROM votes WHERE entity_id IS NOT NULL GROUP BY ALL HAVING count(*) > 1),
winners AS (
  SELECT level, entity_id, field_name, n_records, top, min(v) AS v, count(*) AS k
  FROM best JOIN votes USING (level, entity_id, field_name) WHERE n = top AND v IS NOT NULL GROUP BY ALL)
SELECT level, entity_id, field_name, CASE WHEN k = 1 THEN v END AS proposed_value, n_records,
       CASE WHEN k = 1 THEN n_records - top END AS n_to_change
FROM winners
