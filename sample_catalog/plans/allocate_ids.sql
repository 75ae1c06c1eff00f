WITH m AS (
  SELECT coalesce(max(CAST(substr(molecular_id, 2) AS HUGEINT)), 0) AS m FROM records
  WHERE regexp_full_match(molecular_id, 'M[0-9]+')),
v AS (
  SELECT request_id, redcap_data_access_group FROM id_requests r
  WHERE r.redcap_data_access_group IS NOT NULL AND r.redcap_data_access_group <> ''
    AND r.redcap_data_access_group IN (SELECT redcap_data_access_group FROM records)),
n AS (SELECT request_id, redcap_data_access_group,
             CAST((SELECT m FROM m) + row_number() OVER (ORDER BY request_id) AS VARCHAR) AS s FROM v)
SELECT request_id, 'M' || CASE WHEN length(s) < 8 THEN lpad(s, 8, '0') ELSE s END AS molecular_id,
       redcap_data_access_group
FROM n
