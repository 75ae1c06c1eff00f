WITH d AS (
  SELECT NULLIF(molecular_id, '') AS molecular_id, NULLIF(redcap_data_access_group, '') AS redcap_data_access_group,
         NULLIF(subject_id, '') AS subject_id, NULLIF(biospecimen_id, '') AS biospecimen_id,
         NULLIF(ext_biospecimen_id, '') AS ext_biospecimen_id, NULLIF(assay_material_id, '') AS assay_material_id,
         NULLIF(extraction_type, '') AS extraction_type, NULLIF(nucleic_acid_yield_ng, '') AS nucleic_acid_yield_ng,
         NULLIF(assay_date, '') AS assay_date
  FROM records),
bad AS (
  SELECT assay_material_id FROM (
    SELECT DISTINCT assay_material_id, redcap_data_access_group, extraction_type, nucleic_acid_yield_ng, assay_date
    FROM d)
  GROUP BY assay_material_id HAVING count(*) > 1)
SELECT d.* FROM d WHERE EXISTS (SELECT 1 FROM bad WHERE bad.assay_material_id IS NOT DISTINCT FROM d.assay_material_id)
