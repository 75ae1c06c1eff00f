SELECT NULLIF(redcap_data_access_group, '') AS redcap_data_access_group,
  CAST(date_trunc('month', CASE
    WHEN regexp_full_match(submission_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN try_strptime(submission_date, '%Y-%m-%d')
    WHEN regexp_full_match(submission_date, '[0-9]{2}/[0-9]{2}/[0-9]{4}') THEN try_strptime(submission_date, '%m/%d/%Y')
  END) AS DATE) AS month,
  count(*) AS n_records
FROM records GROUP BY ALL
