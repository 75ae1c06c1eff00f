WITH d AS (
  SELECT NULLIF(subject_id, '') AS subject_id, NULLIF(redcap_data_access_group, '') AS g,
         NULLIF(study_name, '') AS a1, NULLIF(consent_code, '') AS a2, NULLIF(sex, '') AS a3,
         NULLIF(age_at_diagnosis, '') AS a4, NULLIF(diagnosis, '') AS a5, NULLIF(race_ethnicity, '') AS a6,
         NULLIF(vital_status, '') AS a7, NULLIF(relapse_status, '') AS a8
  FROM records),
t AS (SELECT subject_id, g, a1, a2, a3, a4, a5, a6, a7, a8, count(*) AS n FROM d GROUP BY ALL)
SELECT subject_id, count(*) AS n_tuples, CAST(sum(n) AS BIGINT) AS n_records
FROM t GROUP BY subject_id HAVING count(*) > 1
