SELECT DISTINCT 'submission' AS source, upload_file, row_in_file, NULL::BIGINT AS request_id, redcap_data_access_group,
  'missing_key' AS reason
FROM submissions WHERE coalesce(molecular_id, '') IN ('', 'NA')
UNION ALL
SELECT DISTINCT 'id_request', NULL, NULL, request_id, redcap_data_access_group,
  CASE WHEN coalesce(redcap_data_access_group, '') = '' THEN 'missing_group' ELSE 'unknown_group' END
FROM id_requests
WHERE coalesce(redcap_data_access_group, '') = ''
  OR redcap_data_access_group NOT IN (SELECT redcap_data_access_group FROM records WHERE redcap_data_access_group IS NOT NULL)
