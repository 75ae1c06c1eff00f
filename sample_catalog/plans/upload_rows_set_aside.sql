SELECT * FROM submissions WHERE molecular_id IS NULL OR molecular_id IN ('', 'NA')
