WITH current AS (
  SELECT bucket, key, size, etag, molecular_id AS tag FROM object_listing
  QUALIFY row_number() OVER (PARTITION BY bucket, key ORDER BY last_modified DESC, listed_at DESC, etag DESC,
    listing_file DESC, size DESC NULLS LAST, molecular_id DESC NULLS LAST) = 1),
members AS (
  SELECT 'data_is_public' AS project, * FROM records WHERE data_is_public = '1'
  UNION ALL SELECT 'data_is_consortium', * FROM records WHERE data_is_consortium = '1')
SELECT project, bucket, key, size, etag, molecular_id, nullif(redcap_data_access_group, '') AS redcap_data_access_group,
  nullif(subject_id, '') AS subject_id, nullif(biospecimen_id, '') AS biospecimen_id,
  nullif(ext_biospecimen_id, '') AS ext_biospecimen_id, nullif(assay_material_id, '') AS assay_material_id,
  nullif(submission_date, '') AS submission_date, nullif(submitter_lab, '') AS submitter_lab,
  nullif(priority, '') AS priority, nullif(study_name, '') AS study_name, nullif(consent_code, '') AS consent_code,
  nullif(sex, '') AS sex, nullif(age_at_diagnosis, '') AS age_at_diagnosis, nullif(diagnosis, '') AS diagnosis,
  nullif(race_ethnicity, '') AS race_ethnicity, nullif(tissue_type, '') AS tissue_type,
  nullif(collection_method, '') AS collection_method, nullif(specimen_timepoint, '') AS specimen_timepoint,
  nullif(extraction_type, '') AS extraction_type, nullif(nucleic_acid_yield_ng, '') AS nucleic_acid_yield_ng,
  nullif(assay_date, '') AS assay_date, nullif(sequencing_platform, '') AS sequencing_platform,
  nullif(library_strategy, '') AS library_strategy, nullif(read_length, '') AS read_length,
  nullif(genome_build, '') AS genome_build
FROM members JOIN current ON tag = molecular_id
