WITH d AS (
  SELECT NULLIF(molecular_id, '') AS molecular_id, NULLIF(subject_id, '') AS subject_id,
         NULLIF(biospecimen_id, '') AS biospecimen_id, NULLIF(assay_material_id, '') AS assay_material_id, NULLIF(extraction_type, '') AS extraction_type
  FROM submissions),
bad AS (SELECT assay_material_id FROM (SELECT DISTINCT assay_material_id, extraction_type FROM d) GROUP BY assay_material_id HAVING count(*) > 1)
SELECT d.* FROM d WHERE EXISTS (SELECT 1 FROM bad WHERE bad.assay_material_id IS NOT DISTINCT FROM d.assay_material_id)
