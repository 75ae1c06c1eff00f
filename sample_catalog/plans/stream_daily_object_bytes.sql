WITH v AS (SELECT bucket, key, etag, last_modified, max(size) AS size FROM object_listing GROUP BY ALL)
SELECT bucket, CAST(timezone('UTC', last_modified) AS DATE) AS day, count(*) AS n_versions,
       CAST(sum(size) AS BIGINT) AS total_size
FROM v GROUP BY ALL
