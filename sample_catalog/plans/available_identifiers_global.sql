WITH used AS (
  SELECT DISTINCT id_type, identifier FROM (
    UNPIVOT (SELECT molecular_id, subject_id, biospecimen_id, assay_material_id FROM records)
    ON COLUMNS(*) INTO NAME id_type VALUE identifier))
SELECT c.* FROM candidates c
WHERE NOT EXISTS (SELECT 1 FROM used u WHERE u.id_type = c.id_type AND u.identifier = c.identifier)
