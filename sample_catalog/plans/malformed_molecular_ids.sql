SELECT molecular_id, redcap_data_access_group,
  CASE WHEN regexp_full_match(molecular_id, 'm[0-9]{8,}') THEN 'lowercase_prefix'
       WHEN regexp_full_match(molecular_id, 'M[0-9]{8,}.+') THEN 'suffix'
       WHEN regexp_full_match(molecular_id, 'M[0-9]{1,7}') THEN 'short'
       ELSE 'other' END AS reason
FROM records WHERE NOT regexp_full_match(molecular_id, 'M[0-9]{8,}')
