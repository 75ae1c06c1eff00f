WITH v AS (
  SELECT bucket, key, etag, last_modified, min(listed_at) AS first_listed FROM object_listing GROUP BY ALL)
SELECT bucket, key, etag, last_modified, first_listed,
       (epoch_us(first_listed) - epoch_us(last_modified)) / 86400000000.0 AS delay_days
FROM v WHERE epoch_us(first_listed) - epoch_us(last_modified) > 2592000000000
