WITH w AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY molecular_id
                                 ORDER BY submitted_at DESC, upload_file DESC, row_in_file DESC) AS rn
    FROM submissions WHERE molecular_id IS NOT NULL AND molecular_id NOT IN ('', 'NA')) WHERE rn = 1),
p AS (
  SELECT molecular_id AS k, subject_id, biospecimen_id, assay_material_id, study_name, sex, diagnosis, tissue_type,
         extraction_type, priority, sequencing_platform, redcap_data_access_group, CAST(read_length AS VARCHAR) AS read_length
  FROM w)
SELECT coalesce(r.molecular_id, p.k) AS molecular_id,
  CASE WHEN p.redcap_data_access_group NOT IN ('', 'NA') THEN p.redcap_data_access_group ELSE r.redcap_data_access_group END AS redcap_data_access_group,
  CASE WHEN p.subject_id NOT IN ('', 'NA') THEN p.subject_id ELSE r.subject_id END AS subject_id,
  CASE WHEN p.biospecimen_id NOT IN ('', 'NA') THEN p.biospecimen_id ELSE r.biospecimen_id END AS biospecimen_id,
  r.ext_biospecimen_id,
  CASE WHEN p.assay_material_id NOT IN ('', 'NA') THEN p.assay_material_id ELSE r.assay_material_id END AS assay_material_id,
  r.submission_date, r.submitter_lab,
  CASE WHEN p.priority NOT IN ('', 'NA') THEN p.priority ELSE r.priority END AS priority,
  r.rep_ids_complete,
  CASE WHEN p.study_name NOT IN ('', 'NA') THEN p.study_name ELSE r.study_name END AS study_name,
  r.consent_code,
  CASE WHEN p.sex NOT IN ('', 'NA') THEN p.sex ELSE r.sex END AS sex,
  r.age_at_diagnosis,
  CASE WHEN p.diagnosis NOT IN ('', 'NA') THEN p.diagnosis ELSE r.diagnosis END AS diagnosis,
  r.race_ethnicity, r.rep_patient_complete, r.vital_status, r.relapse_status,
  CASE WHEN p.tissue_type NOT IN ('', 'NA') THEN p.tissue_type ELSE r.tissue_type END AS tissue_type,
  r.collection_method, r.specimen_timepoint, r.blast_percent, r.flt3_status, r.npm1_status,
  CASE WHEN p.extraction_type NOT IN ('', 'NA') THEN p.extraction_type ELSE r.extraction_type END AS extraction_type,
  r.nucleic_acid_yield_ng, r.assay_date, r.rep_laboratory_complete,
  CASE WHEN p.sequencing_platform NOT IN ('', 'NA') THEN p.sequencing_platform ELSE r.sequencing_platform END AS sequencing_platform,
  r.library_strategy,
  CASE WHEN p.read_length NOT IN ('', 'NA') THEN p.read_length ELSE r.read_length END AS read_length,
  r.genome_build, r.rep_genomics_complete, r.lab_notes, r.scratch_flag, r.legacy_code, r.data_is_public,
  r.data_is_consortium, r.outcomes_complete
FROM records r FULL OUTER JOIN p ON r.molecular_id = p.k
