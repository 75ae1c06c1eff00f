WITH months AS (
  SELECT unnest(generate_series(date_trunc('month', min(last_modified)), date_trunc('month', max(last_modified)),
                                INTERVAL 1 MONTH)) AS month
  FROM object_listing),
states AS (
  SELECT l.bucket, m.month, l.size,
         row_number() OVER (PARTITION BY l.bucket, l.key, m.month
                            ORDER BY l.last_modified DESC, l.listed_at DESC, l.etag DESC, l.listing_file DESC,
                                     l.size DESC NULLS LAST) AS rn
  FROM months m JOIN object_listing l ON l.last_modified < m.month + INTERVAL 1 MONTH)
SELECT bucket, CAST(month AS DATE) AS month, count(*) AS n_objects,
       CAST(coalesce(sum(size), 0) AS BIGINT) AS total_size
FROM states WHERE rn = 1 GROUP BY ALL
