WITH cur AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY bucket, key
                                 ORDER BY last_modified DESC, listed_at DESC, etag DESC, listing_file DESC,
                                          size DESC NULLS LAST, storage_class DESC NULLS LAST,
                                          molecular_id DESC NULLS LAST, stage DESC NULLS LAST,
                                          omics_type DESC NULLS LAST) AS rn
    FROM object_listing) WHERE rn = 1),
j AS (
  SELECT cur.size, r.molecular_id AS rk,
         CASE WHEN r.molecular_id IS NULL THEN '(unmatched)' ELSE NULLIF(r.redcap_data_access_group, '') END AS g
  FROM cur LEFT JOIN records r ON cur.molecular_id = r.molecular_id)
SELECT g AS redcap_data_access_group, count(*) AS n_objects, CAST(sum(size) AS BIGINT) AS total_size,
       count(DISTINCT rk) AS n_records
FROM j GROUP BY g
