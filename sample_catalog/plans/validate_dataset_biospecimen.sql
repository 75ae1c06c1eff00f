WITH d AS (
  SELECT NULLIF(molecular_id, '') AS molecular_id, NULLIF(redcap_data_access_group, '') AS redcap_data_access_group,
         NULLIF(subject_id, '') AS subject_id, NULLIF(biospecimen_id, '') AS biospecimen_id,
         NULLIF(ext_biospecimen_id, '') AS ext_biospecimen_id, NULLIF(assay_material_id, '') AS assay_material_id,
         NULLIF(tissue_type, '') AS tissue_type, NULLIF(collection_method, '') AS collection_method,
         NULLIF(specimen_timepoint, '') AS specimen_timepoint, NULLIF(blast_percent, '') AS blast_percent,
         NULLIF(flt3_status, '') AS flt3_status, NULLIF(npm1_status, '') AS npm1_status
  FROM records),
bad AS (
  SELECT biospecimen_id FROM (
    SELECT DISTINCT biospecimen_id, redcap_data_access_group, tissue_type, collection_method, specimen_timepoint,
           blast_percent, flt3_status, npm1_status FROM d)
  GROUP BY biospecimen_id HAVING count(*) > 1)
SELECT d.* FROM d WHERE EXISTS (SELECT 1 FROM bad WHERE bad.biospecimen_id IS NOT DISTINCT FROM d.biospecimen_id)
