SELECT DISTINCT s.upload_file, s.row_in_file, s.molecular_id, r.redcap_data_access_group AS old_group,
       s.redcap_data_access_group AS new_group
FROM submissions s JOIN records r ON s.molecular_id = r.molecular_id
WHERE s.redcap_data_access_group IS NOT NULL AND s.redcap_data_access_group NOT IN ('', 'NA')
  AND s.redcap_data_access_group IS DISTINCT FROM r.redcap_data_access_group
