WITH n AS (SELECT count(*) AS n FROM submissions),
dup AS (
  SELECT coalesce(sum(c), 0) AS n FROM (
    SELECT molecular_id, count(*) AS c FROM submissions
    WHERE molecular_id IS NOT NULL AND molecular_id NOT IN ('', 'NA') GROUP BY molecular_id HAVING count(*) > 1)),
rep AS (
  SELECT f AS field_name, 'unknown_field' AS concern, (SELECT n FROM n) AS n_rows
  FROM (VALUES ('upload_file'), ('row_in_file'), ('submitted_at'), ('platfrom'), ('sample_notes'), ('qc_pass')) t(f)
  UNION ALL SELECT 'qc_pass', 'boolean_field', (SELECT n FROM n)
  UNION ALL SELECT 'molecular_id', 'blank_key',
    (SELECT count(*) FROM submissions WHERE molecular_id IS NULL OR molecular_id IN ('', 'NA'))
  UNION ALL SELECT 'molecular_id', 'duplicate_key', (SELECT n FROM dup))
SELECT field_name, concern, CAST(n_rows AS BIGINT) AS n_rows FROM rep WHERE n_rows > 0
