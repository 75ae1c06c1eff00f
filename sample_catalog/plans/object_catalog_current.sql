WITH cur AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY bucket, key
                                 ORDER BY last_modified DESC, listed_at DESC, etag DESC, listing_file DESC,
                                          size DESC NULLS LAST, storage_class DESC NULLS LAST,
                                          molecular_id DESC NULLS LAST, stage DESC NULLS LAST,
                                          omics_type DESC NULLS LAST) AS rn
    FROM object_listing) WHERE rn = 1),
v AS (SELECT bucket, key, count(*) AS n_versions FROM (SELECT DISTINCT bucket, key, last_modified, etag FROM object_listing) GROUP BY ALL)
SELECT c.bucket, c.key, c.size, c.last_modified, c.etag, c.storage_class, c.molecular_id, c.stage, c.omics_type,
       c.listed_at, v.n_versions
FROM cur c JOIN v ON c.bucket = v.bucket AND c.key = v.key
