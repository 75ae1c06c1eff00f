WITH d AS (
  SELECT NULLIF(molecular_id, '') AS molecular_id, NULLIF(subject_id, '') AS subject_id,
         NULLIF(biospecimen_id, '') AS biospecimen_id, NULLIF(assay_material_id, '') AS assay_material_id, NULLIF(tissue_type, '') AS tissue_type
  FROM submissions),
bad AS (SELECT biospecimen_id FROM (SELECT DISTINCT biospecimen_id, tissue_type FROM d) GROUP BY biospecimen_id HAVING count(*) > 1)
SELECT d.* FROM d WHERE EXISTS (SELECT 1 FROM bad WHERE bad.biospecimen_id IS NOT DISTINCT FROM d.biospecimen_id)
