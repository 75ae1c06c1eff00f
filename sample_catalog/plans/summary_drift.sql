WITH cur AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY bucket, key
                                 ORDER BY last_modified DESC, listed_at DESC, etag DESC, listing_file DESC,
                                          size DESC NULLS LAST, storage_class DESC NULLS LAST,
                                          molecular_id DESC NULLS LAST, stage DESC NULLS LAST,
                                          omics_type DESC NULLS LAST) AS rn
    FROM object_listing) WHERE rn = 1),
s AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY bucket, stage ORDER BY generated_at DESC, summary_file DESC,
                                                     n_objects DESC, total_size DESC) AS rn
    FROM object_summaries WHERE prefix = 'tg') WHERE rn = 1),
c AS (SELECT bucket, stage, count(*) AS n, CAST(coalesce(sum(size), 0) AS BIGINT) AS sz FROM cur GROUP BY ALL)
SELECT coalesce(s.bucket, c.bucket) AS bucket, CASE WHEN s.bucket IS NOT NULL THEN s.stage ELSE c.stage END AS stage,
       s.generated_at, s.n_objects AS summary_n_objects, s.total_size AS summary_total_size,
       c.n AS catalog_n_objects, c.sz AS catalog_total_size, c.n - s.n_objects AS n_objects_diff
FROM s FULL OUTER JOIN c ON s.bucket = c.bucket AND s.stage IS NOT DISTINCT FROM c.stage
