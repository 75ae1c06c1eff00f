SELECT d.* FROM definitions d
WHERE d.Category IS NOT NULL AND d.Category <> 'Bioinformatics'
  AND (d.Annotation IS NULL OR d.Annotation NOT IN (
    SELECT column_name FROM (DESCRIBE records) WHERE NOT suffix(column_name, '_complete')))
