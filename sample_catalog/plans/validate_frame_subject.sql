WITH d AS (
  SELECT NULLIF(molecular_id, '') AS molecular_id, NULLIF(subject_id, '') AS subject_id,
         NULLIF(biospecimen_id, '') AS biospecimen_id, NULLIF(assay_material_id, '') AS assay_material_id, NULLIF(study_name, '') AS study_name, NULLIF(sex, '') AS sex, NULLIF(diagnosis, '') AS diagnosis
  FROM submissions),
bad AS (SELECT subject_id FROM (SELECT DISTINCT subject_id, study_name, sex, diagnosis FROM d) GROUP BY subject_id HAVING count(*) > 1)
SELECT d.* FROM d WHERE EXISTS (SELECT 1 FROM bad WHERE bad.subject_id IS NOT DISTINCT FROM d.subject_id)
