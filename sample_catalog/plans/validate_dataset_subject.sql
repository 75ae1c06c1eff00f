WITH d AS (
  SELECT NULLIF(molecular_id, '') AS molecular_id, NULLIF(redcap_data_access_group, '') AS redcap_data_access_group,
         NULLIF(subject_id, '') AS subject_id, NULLIF(biospecimen_id, '') AS biospecimen_id,
         NULLIF(ext_biospecimen_id, '') AS ext_biospecimen_id, NULLIF(assay_material_id, '') AS assay_material_id,
         NULLIF(study_name, '') AS study_name, NULLIF(consent_code, '') AS consent_code, NULLIF(sex, '') AS sex,
         NULLIF(age_at_diagnosis, '') AS age_at_diagnosis, NULLIF(diagnosis, '') AS diagnosis,
         NULLIF(race_ethnicity, '') AS race_ethnicity, NULLIF(vital_status, '') AS vital_status,
         NULLIF(relapse_status, '') AS relapse_status
  FROM records),
bad AS (
  SELECT subject_id FROM (
    SELECT DISTINCT subject_id, redcap_data_access_group, study_name, consent_code, sex, age_at_diagnosis,
           diagnosis, race_ethnicity, vital_status, relapse_status FROM d)
  GROUP BY subject_id HAVING count(*) > 1)
SELECT d.* FROM d WHERE EXISTS (SELECT 1 FROM bad WHERE bad.subject_id IS NOT DISTINCT FROM d.subject_id)
