WITH logged AS (SELECT request_id, molecular_id, min(batch_id) AS batch_id FROM issued_ids GROUP BY ALL),
ids AS (SELECT molecular_id FROM records UNION ALL SELECT molecular_id FROM issued_ids),
top AS (SELECT coalesce(max(CAST(substr(molecular_id, 2) AS BIGINT)), 0) AS n FROM ids
        WHERE regexp_full_match(molecular_id, 'M[0-9]+')),
open AS (SELECT DISTINCT request_id FROM id_requests
         WHERE request_id NOT IN (SELECT request_id FROM issued_ids) AND redcap_data_access_group <> ''
           AND redcap_data_access_group IN (SELECT redcap_data_access_group FROM records)),
new AS (SELECT request_id, n + row_number() OVER (ORDER BY request_id) AS n FROM open, top),
issues AS (SELECT * FROM logged UNION ALL
  SELECT request_id, 'M' || CASE WHEN n < 100000000 THEN lpad(CAST(n AS VARCHAR), 8, '0') ELSE CAST(n AS VARCHAR) END,
         (SELECT coalesce(max(batch_id), 0) + 1 FROM issued_ids) FROM new)
SELECT *, count(*) OVER (PARTITION BY request_id) > 1 OR count(*) OVER (PARTITION BY molecular_id) > 1 AS conflict
FROM issues
