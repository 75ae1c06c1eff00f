SELECT r.*, CASE WHEN r.redcap_data_access_group IS NULL OR r.redcap_data_access_group = '' THEN 'missing_group'
                 ELSE 'unknown_group' END AS reason
FROM id_requests r
WHERE r.redcap_data_access_group IS NULL OR r.redcap_data_access_group = ''
   OR r.redcap_data_access_group NOT IN (
     SELECT redcap_data_access_group FROM records WHERE redcap_data_access_group IS NOT NULL)
