SELECT coalesce(NULLIF(molecular_id, 'NA'), '') AS molecular_id,
       coalesce(NULLIF(subject_id, 'NA'), '') AS subject_id,
       coalesce(NULLIF(biospecimen_id, 'NA'), '') AS biospecimen_id,
       coalesce(NULLIF(assay_material_id, 'NA'), '') AS assay_material_id,
       coalesce(NULLIF(study_name, 'NA'), '') AS study_name,
       coalesce(NULLIF(sex, 'NA'), '') AS sex,
       coalesce(NULLIF(diagnosis, 'NA'), '') AS diagnosis,
       coalesce(NULLIF(tissue_type, 'NA'), '') AS tissue_type,
       coalesce(NULLIF(extraction_type, 'NA'), '') AS extraction_type,
       coalesce(NULLIF(priority, 'NA'), '') AS priority,
       coalesce(NULLIF(sequencing_platform, 'NA'), '') AS sequencing_platform,
       coalesce(NULLIF(redcap_data_access_group, 'NA'), '') AS redcap_data_access_group,
       coalesce(NULLIF(CAST(read_length AS VARCHAR), 'NA'), '') AS read_length
FROM submissions
