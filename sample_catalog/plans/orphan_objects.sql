WITH cur AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY bucket, key
                                 ORDER BY last_modified DESC, listed_at DESC, etag DESC, listing_file DESC,
                                          size DESC NULLS LAST, storage_class DESC NULLS LAST,
                                          molecular_id DESC NULLS LAST, stage DESC NULLS LAST,
                                          omics_type DESC NULLS LAST) AS rn
    FROM object_listing) WHERE rn = 1)
SELECT bucket, key, molecular_id, size,
       CASE WHEN molecular_id IS NULL OR molecular_id = '' THEN 'untagged' ELSE 'unknown_record' END AS reason
FROM cur
WHERE molecular_id IS NULL OR molecular_id = '' OR molecular_id NOT IN (SELECT molecular_id FROM records)
