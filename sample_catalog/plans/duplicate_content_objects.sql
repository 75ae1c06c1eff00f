WITH cur AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY bucket, key
                                 ORDER BY last_modified DESC, listed_at DESC, etag DESC, listing_file DESC,
                                          size DESC NULLS LAST, storage_class DESC NULLS LAST,
                                          molecular_id DESC NULLS LAST, stage DESC NULLS LAST,
                                          omics_type DESC NULLS LAST) AS rn
    FROM object_listing) WHERE rn = 1),
s AS (SELECT * FROM cur WHERE size > 0),
g AS (SELECT etag, count(*) AS n_copies FROM s GROUP BY etag HAVING count(*) >= 2)
SELECT s.etag, s.bucket, s.key, s.size, g.n_copies FROM s JOIN g ON s.etag = g.etag
