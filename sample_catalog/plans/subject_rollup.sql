WITH d AS (
  SELECT NULLIF(subject_id, '') AS s, NULLIF(biospecimen_id, '') AS b, NULLIF(assay_material_id, '') AS a,
         NULLIF(redcap_data_access_group, '') AS g, NULLIF(study_name, '') AS t1, NULLIF(consent_code, '') AS t2,
         NULLIF(sex, '') AS t3, NULLIF(age_at_diagnosis, '') AS t4, NULLIF(diagnosis, '') AS t5,
         NULLIF(race_ethnicity, '') AS t6, NULLIF(vital_status, '') AS t7, NULLIF(relapse_status, '') AS t8
  FROM records WHERE NULLIF(subject_id, '') IS NOT NULL),
tuples AS (SELECT s, count(*) AS nt FROM (SELECT DISTINCT s, g, t1, t2, t3, t4, t5, t6, t7, t8 FROM d) GROUP BY s),
agg AS (
  SELECT s, count(*) AS n_records, count(DISTINCT b) AS n_biospecimens, count(DISTINCT a) AS n_assay_materials,
         list_sort(list_distinct(list(g))) AS access_groups
  FROM d GROUP BY s)
SELECT agg.s AS subject_id, n_records, n_biospecimens, n_assay_materials, access_groups, tuples.nt = 1 AS consistent
FROM agg JOIN tuples ON agg.s = tuples.s
