WITH w AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY molecular_id
                                 ORDER BY submitted_at DESC, upload_file DESC, row_in_file DESC) AS rn
    FROM submissions WHERE molecular_id IS NOT NULL AND molecular_id NOT IN ('', 'NA')) WHERE rn = 1),
new AS (
  SELECT k, upload_file, row_in_file, field_name, new_value FROM (
    UNPIVOT (SELECT molecular_id AS k, upload_file, row_in_file, subject_id, biospecimen_id, assay_material_id,
                    study_name, sex, diagnosis, tissue_type, extraction_type, priority, sequencing_platform,
                    redcap_data_access_group, CAST(read_length AS VARCHAR) AS read_length FROM w)
    ON COLUMNS(* EXCLUDE (k, upload_file, row_in_file)) INTO NAME field_name VALUE new_value)),
old AS (
  SELECT k, field_name, old_value FROM (SELECT * FROM (SELECT molecular_id AS k, subject_id, biospecimen_id, assay_material_id, study_name, sex,
                                  diagnosis, tissue_type, extraction_type, priority, sequencing_platform,
                                  redcap_data_access_group, read_length FROM records) AS __u UNPIVOT INCLUDE NULLS (old_value FOR field_name IN (COLUMNS(* EXCLUDE (k))))))
SELECT n.k AS molecular_id, n.field_name, o.old_value, n.new_value, n.upload_file, n.row_in_file
FROM new n JOIN old o ON n.k = o.k AND n.field_name = o.field_name
WHERE n.new_value IS NOT NULL AND n.new_value NOT IN ('', 'NA') AND n.new_value IS DISTINCT FROM o.old_value
