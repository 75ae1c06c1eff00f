WITH fill AS (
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
),
over AS (
WITH keys AS (SELECT DISTINCT molecular_id AS k FROM records),
valid AS (
  SELECT p.* FROM copy_pairs p
  WHERE p.overwrite = true AND p.copy_from IN (SELECT k FROM keys) AND p.copy_to IN (SELECT k FROM keys)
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
SELECT f.pair_id, f.copy_to AS molecular_id, f.field_name, CASE WHEN f.field_name IN ('molecular_id', 'redcap_data_access_group') THEN t.v ELSE s.v END AS value,
       (CASE WHEN f.field_name IN ('molecular_id', 'redcap_data_access_group') THEN t.v ELSE s.v END) IS DISTINCT FROM t.v AS changed
FROM fields f
JOIN long s ON s.k = f.copy_from AND s.field_name = f.field_name
JOIN long t ON t.k = f.copy_to AND t.field_name = f.field_name
),
cells AS (SELECT * FROM fill WHERE changed UNION ALL SELECT * FROM over WHERE changed)
SELECT
  r.molecular_id,
  CASE WHEN EXISTS (SELECT 1 FROM cells c WHERE c.molecular_id = r.molecular_id AND c.field_name = 'redcap_data_access_group') THEN (SELECT c.value FROM cells c WHERE c.molecular_id = r.molecular_id AND c.field_name = 'redcap_data_access_group') ELSE r.redcap_data_access_group END AS redcap_data_access_group,
  CASE WHEN EXISTS (SELECT 1 FROM cells c WHERE c.molecular_id = r.molecular_id AND c.field_name = 'subject_id') THEN (SELECT c.value FROM cells c WHERE c.molecular_id = r.molecular_id AND c.field_name = 'subject_id') ELSE r.subject_id END AS subject_id,
  CASE WHEN EXISTS (SELECT 1 FROM cells c WHERE c.molecular_id = r.molecular_id AND c.field_name = 'biospecimen_id') THEN (SELECT c.value FROM cells c WHERE c.molecular_id = r.molecular_id AND c.field_name = 'biospecimen_id') ELSE r.biospecimen_id END AS biospecimen_id,
  CASE WHEN EXISTS (SELECT 1 FROM cells c WHERE c.molecular_id = r.molecular_id AND c.field_name = 'ext_biospecimen_id') THEN (SELECT c.value FROM cells c WHERE c.molecular_id = r.molecular_id AND c.field_name = 'ext_biospecimen_id') ELSE r.ext_biospecimen_id END AS ext_biospecimen_id,
  CASE WHEN EXISTS (SELECT 1 FROM cells c WHERE c.molecular_id = r.molecular_id AND c.field_name = 'assay_material_id') THEN (SELECT c.value FROM cells c WHERE c.molecular_id = r.molecular_id AND c.field_name = 'assay_material_id') ELSE r.assay_material_id END AS assay_material_id,
  CASE WHEN EXISTS (SELECT 1 FROM cells c WHERE c.molecular_id = r.molecular_id AND c.field_name = 'submission_date') THEN (SELECT c.value FROM cells c WHERE c.molecular_id = r.molecular_id AND c.field_name = 'submission_date') ELSE r.submission_date END AS submission_date,
  CASE WHEN EXISTS (SELECT 1 FROM cells c WHERE c.molecular_id = r.molecular_id AND c.field_name = 'submitter_lab') THEN (SELECT c.value FROM cells c WHERE c.molecular_id = r.molecular_id AND c.field_name = 'submitter_lab') ELSE r.submitter_lab END AS submitter_lab,
  CASE WHEN EXISTS (SELECT 1 FROM cells c WHERE c.molecular_id = r.molecular_id AND c.field_name = 'priority') THEN (SELECT c.value FROM cells c WHERE c.molecular_id = r.molecular_id AND c.field_name = 'priority') ELSE r.priority END AS priority,
  CASE WHEN EXISTS (SELECT 1 FROM cells c WHERE c.molecular_id = r.molecular_id AND c.field_name = 'rep_ids_complete') THEN (SELECT c.value FROM cells c WHERE c.molecular_id = r.molecular_id AND c.field_name = 'rep_ids_complete') ELSE r.rep_ids_complete END AS rep_ids_complete,
  CASE WHEN EXISTS (SELECT 1 FROM cells c WHERE c.molecular_id = r.molecular_id AND c.field_name = 'study_name') THEN (SELECT c.value FROM cells c WHERE c.molecular_id = r.molecular_id AND c.field_name = 'study_name') ELSE r.study_name END AS study_name,
  CASE WHEN EXISTS (SELECT 1 FROM cells c WHERE c.molecular_id = r.molecular_id AND c.field_name = 'consent_code') THEN (SELECT c.value FROM cells c WHERE c.molecular_id = r.molecular_id AND c.field_name = 'consent_code') ELSE r.consent_code END AS consent_code,
  CASE WHEN EXISTS (SELECT 1 FROM cells c WHERE c.molecular_id = r.molecular_id AND c.field_name = 'sex') THEN (SELECT c.value FROM cells c WHERE c.molecular_id = r.molecular_id AND c.field_name = 'sex') ELSE r.sex END AS sex,
  CASE WHEN EXISTS (SELECT 1 FROM cells c WHERE c.molecular_id = r.molecular_id AND c.field_name = 'age_at_diagnosis') THEN (SELECT c.value FROM cells c WHERE c.molecular_id = r.molecular_id AND c.field_name = 'age_at_diagnosis') ELSE r.age_at_diagnosis END AS age_at_diagnosis,
  CASE WHEN EXISTS (SELECT 1 FROM cells c WHERE c.molecular_id = r.molecular_id AND c.field_name = 'diagnosis') THEN (SELECT c.value FROM cells c WHERE c.molecular_id = r.molecular_id AND c.field_name = 'diagnosis') ELSE r.diagnosis END AS diagnosis,
  CASE WHEN EXISTS (SELECT 1 FROM cells c WHERE c.molecular_id = r.molecular_id AND c.field_name = 'race_ethnicity') THEN (SELECT c.value FROM cells c WHERE c.molecular_id = r.molecular_id AND c.field_name = 'race_ethnicity') ELSE r.race_ethnicity END AS race_ethnicity,
  CASE WHEN EXISTS (SELECT 1 FROM cells c WHERE c.molecular_id = r.molecular_id AND c.field_name = 'rep_patient_complete') THEN (SELECT c.value FROM cells c WHERE c.molecular_id = r.molecular_id AND c.field_name = 'rep_patient_complete') ELSE r.rep_patient_complete END AS rep_patient_complete,
  CASE WHEN EXISTS (SELECT 1 FROM cells c WHERE c.molecular_id = r.molecular_id AND c.field_name = 'vital_status') THEN (SELECT c.value FROM cells c WHERE c.molecular_id = r.molecular_id AND c.field_name = 'vital_status') ELSE r.vital_status END AS vital_status,
  CASE WHEN EXISTS (SELECT 1 FROM cells c WHERE c.molecular_id = r.molecular_id AND c.field_name = 'relapse_status') THEN (SELECT c.value FROM cells c WHERE c.molecular_id = r.molecular_id AND c.field_name = 'relapse_status') ELSE r.relapse_status END AS relapse_status,
  CASE WHEN EXISTS (SELECT 1 FROM cells c WHERE c.molecular_id = r.molecular_id AND c.field_name = 'tissue_type') THEN (SELECT c.value FROM cells c WHERE c.molecular_id = r.molecular_id AND c.field_name = 'tissue_type') ELSE r.tissue_type END AS tissue_type,
  CASE WHEN EXISTS (SELECT 1 FROM cells c WHERE c.molecular_id = r.molecular_id AND c.field_name = 'collection_method') THEN (SELECT c.value FROM cells c WHERE c.molecular_id = r.molecular_id AND c.field_name = 'collection_method') ELSE r.collection_method END AS collection_method,
  CASE WHEN EXISTS (SELECT 1 FROM cells c WHERE c.molecular_id = r.molecular_id AND c.field_name = 'specimen_timepoint') THEN (SELECT c.value FROM cells c WHERE c.molecular_id = r.molecular_id AND c.field_name = 'specimen_timepoint') ELSE r.specimen_timepoint END AS specimen_timepoint,
  CASE WHEN EXISTS (SELECT 1 FROM cells c WHERE c.molecular_id = r.molecular_id AND c.field_name = 'blast_percent') THEN (SELECT c.value FROM cells c WHERE c.molecular_id = r.molecular_id AND c.field_name = 'blast_percent') ELSE r.blast_percent END AS blast_percent,
  CASE WHEN EXISTS (SELECT 1 FROM cells c WHERE c.molecular_id = r.molecular_id AND c.field_name = 'flt3_status') THEN (SELECT c.value FROM cells c WHERE c.molecular_id = r.molecular_id AND c.field_name = 'flt3_status') ELSE r.flt3_status END AS flt3_status,
  CASE WHEN EXISTS (SELECT 1 FROM cells c WHERE c.molecular_id = r.molecular_id AND c.field_name = 'npm1_status') THEN (SELECT c.value FROM cells c WHERE c.molecular_id = r.molecular_id AND c.field_name = 'npm1_status') ELSE r.npm1_status END AS npm1_status,
  CASE WHEN EXISTS (SELECT 1 FROM cells c WHERE c.molecular_id = r.molecular_id AND c.field_name = 'extraction_type') THEN (SELECT c.value FROM cells c WHERE c.molecular_id = r.molecular_id AND c.field_name = 'extraction_type') ELSE r.extraction_type END AS extraction_type,
  CASE WHEN EXISTS (SELECT 1 FROM cells c WHERE c.molecular_id = r.molecular_id AND c.field_name = 'nucleic_acid_yield_ng') THEN (SELECT c.value FROM cells c WHERE c.molecular_id = r.molecular_id AND c.field_name = 'nucleic_acid_yield_ng') ELSE r.nucleic_acid_yield_ng END AS nucleic_acid_yield_ng,
  CASE WHEN EXISTS (SELECT 1 FROM cells c WHERE c.molecular_id = r.molecular_id AND c.field_name = 'assay_date') THEN (SELECT c.value FROM cells c WHERE c.molecular_id = r.molecular_id AND c.field_name = 'assay_date') ELSE r.assay_date END AS assay_date,
  CASE WHEN EXISTS (SELECT 1 FROM cells c WHERE c.molecular_id = r.molecular_id AND c.field_name = 'rep_laboratory_complete') THEN (SELECT c.value FROM cells c WHERE c.molecular_id = r.molecular_id AND c.field_name = 'rep_laboratory_complete') ELSE r.rep_laboratory_complete END AS rep_laboratory_complete,
  CASE WHEN EXISTS (SELECT 1 FROM cells c WHERE c.molecular_id = r.molecular_id AND c.field_name = 'sequencing_platform') THEN (SELECT c.value FROM cells c WHERE c.molecular_id = r.molecular_id AND c.field_name = 'sequencing_platform') ELSE r.sequencing_platform END AS sequencing_platform,
  CASE WHEN EXISTS (SELECT 1 FROM cells c WHERE c.molecular_id = r.molecular_id AND c.field_name = 'library_strategy') THEN (SELECT c.value FROM cells c WHERE c.molecular_id = r.molecular_id AND c.field_name = 'library_strategy') ELSE r.library_strategy END AS library_strategy,
  CASE WHEN EXISTS (SELECT 1 FROM cells c WHERE c.molecular_id = r.molecular_id AND c.field_name = 'read_length') THEN (SELECT c.value FROM cells c WHERE c.molecular_id = r.molecular_id AND c.field_name = 'read_length') ELSE r.read_length END AS read_length,
  CASE WHEN EXISTS (SELECT 1 FROM cells c WHERE c.molecular_id = r.molecular_id AND c.field_name = 'genome_build') THEN (SELECT c.value FROM cells c WHERE c.molecular_id = r.molecular_id AND c.field_name = 'genome_build') ELSE r.genome_build END AS genome_build,
  CASE WHEN EXISTS (SELECT 1 FROM cells c WHERE c.molecular_id = r.molecular_id AND c.field_name = 'rep_genomics_complete') THEN (SELECT c.value FROM cells c WHERE c.molecular_id = r.molecular_id AND c.field_name = 'rep_genomics_complete') ELSE r.rep_genomics_complete END AS rep_genomics_complete,
  CASE WHEN EXISTS (SELECT 1 FROM cells c WHERE c.molecular_id = r.molecular_id AND c.field_name = 'lab_notes') THEN (SELECT c.value FROM cells c WHERE c.molecular_id = r.molecular_id AND c.field_name = 'lab_notes') ELSE r.lab_notes END AS lab_notes,
  CASE WHEN EXISTS (SELECT 1 FROM cells c WHERE c.molecular_id = r.molecular_id AND c.field_name = 'scratch_flag') THEN (SELECT c.value FROM cells c WHERE c.molecular_id = r.molecular_id AND c.field_name = 'scratch_flag') ELSE r.scratch_flag END AS scratch_flag,
  CASE WHEN EXISTS (SELECT 1 FROM cells c WHERE c.molecular_id = r.molecular_id AND c.field_name = 'legacy_code') THEN (SELECT c.value FROM cells c WHERE c.molecular_id = r.molecular_id AND c.field_name = 'legacy_code') ELSE r.legacy_code END AS legacy_code,
  CASE WHEN EXISTS (SELECT 1 FROM cells c WHERE c.molecular_id = r.molecular_id AND c.field_name = 'data_is_public') THEN (SELECT c.value FROM cells c WHERE c.molecular_id = r.molecular_id AND c.field_name = 'data_is_public') ELSE r.data_is_public END AS data_is_public,
  CASE WHEN EXISTS (SELECT 1 FROM cells c WHERE c.molecular_id = r.molecular_id AND c.field_name = 'data_is_consortium') THEN (SELECT c.value FROM cells c WHERE c.molecular_id = r.molecular_id AND c.field_name = 'data_is_consortium') ELSE r.data_is_consortium END AS data_is_consortium,
  CASE WHEN EXISTS (SELECT 1 FROM cells c WHERE c.molecular_id = r.molecular_id AND c.field_name = 'outcomes_complete') THEN (SELECT c.value FROM cells c WHERE c.molecular_id = r.molecular_id AND c.field_name = 'outcomes_complete') ELSE r.outcomes_complete END AS outcomes_complete
FROM records r WHERE r.molecular_id IN (SELECT molecular_id FROM fill UNION SELECT molecular_id FROM over)
