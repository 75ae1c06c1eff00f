WITH cur AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY bucket, key
                                 ORDER BY last_modified DESC, listed_at DESC, etag DESC, listing_file DESC,
                                          size DESC NULLS LAST, storage_class DESC NULLS LAST,
                                          molecular_id DESC NULLS LAST, stage DESC NULLS LAST,
                                          omics_type DESC NULLS LAST) AS rn
    FROM object_listing) WHERE rn = 1)
SELECT bucket, stage, count(*) AS n_objects, CAST(coalesce(sum(size), 0) AS BIGINT) AS total_size,
       count(DISTINCT NULLIF(molecular_id, '')) AS n_records
FROM cur GROUP BY ALL
