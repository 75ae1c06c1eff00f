WITH cur AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY bucket, key
                                 ORDER BY last_modified DESC, listed_at DESC, etag DESC, listing_file DESC,
                                          size DESC NULLS LAST, storage_class DESC NULLS LAST,
                                          molecular_id DESC NULLS LAST, stage DESC NULLS LAST,
                                          omics_type DESC NULLS LAST) AS rn
    FROM object_listing) WHERE rn = 1)
SELECT molecular_id, NULLIF(redcap_data_access_group, '') AS redcap_data_access_group,
       NULLIF(subject_id, '') AS subject_id
FROM records r WHERE NOT EXISTS (SELECT 1 FROM cur WHERE cur.molecular_id = r.molecular_id)
