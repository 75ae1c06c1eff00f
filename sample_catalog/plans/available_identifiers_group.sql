WITH used AS (
  SELECT DISTINCT g, id_type, identifier FROM (
    UNPIVOT (SELECT redcap_data_access_group AS g, molecular_id, subject_id, biospecimen_id, assay_material_id
             FROM records)
    ON molecular_id, subject_id, biospecimen_id, assay_material_id INTO NAME id_type VALUE identifier))
SELECT c.* FROM candidates c
WHERE NOT EXISTS (
  SELECT 1 FROM used u WHERE u.id_type = c.id_type AND u.identifier = c.identifier
    AND (c.redcap_data_access_group IS NULL OR u.g = c.redcap_data_access_group))
