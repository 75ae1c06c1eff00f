SELECT NULLIF(redcap_data_access_group, '') AS redcap_data_access_group, count(*) AS n_records
FROM records GROUP BY 1
