WITH used AS (
  SELECT DISTINCT id_type, identifier FROM (
    UNPIVOT (SELECT molecular_id, subject_id, biospecimen_id, assay_material_id FROM records)
    ON COLUMNS(*) INTO NAME id_type VALUE identifier)),
p AS (SELECT id_type, identifier, count(*) AS n_proposed FROM candidates GROUP BY ALL)
SELECT p.id_type, p.identifier,
  CASE WHEN NOT coalesce(CASE p.id_type
         WHEN 'molecular_id' THEN regexp_full_match(p.identifier, 'M[0-9]{8,}')
         WHEN 'subject_id' THEN regexp_full_match(p.identifier, 'S[0-9]+')
         WHEN 'biospecimen_id' THEN regexp_full_match(p.identifier, 'B[0-9]+')
         WHEN 'assay_material_id' THEN regexp_full_match(p.identifier, 'A[0-9]+') END, false) THEN 'malformed'
       WHEN EXISTS (SELECT 1 FROM used u WHERE u.id_type = p.id_type AND u.identifier = p.identifier) THEN 'used'
       ELSE 'free' END AS status,
  p.n_proposed
FROM p
