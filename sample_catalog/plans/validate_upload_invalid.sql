SELECT coalesce(NULLIF(molecular_id, 'NA'), '') AS molecular_id,
       coalesce(NULLIF(upload_file, 'NA'), '') AS upload_file,
       coalesce(CAST(row_in_file AS VARCHAR), '') AS row_in_file,
       coalesce(strftime(timezone('UTC', submitted_at), '%Y-%m-%d %H:%M:%S'), '') AS submitted_at,
       coalesce(NULLIF(platfrom, 'NA'), '') AS platfrom,
       coalesce(NULLIF(sample_notes, 'NA'), '') AS sample_notes,
       CASE WHEN qc_pass THEN 'TRUE' WHEN NOT qc_pass THEN 'FALSE' ELSE '' END AS qc_pass
FROM submissions
