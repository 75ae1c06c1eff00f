SELECT field_name, CAST(min(position) AS INTEGER) AS position
FROM dictionary WHERE field_name <> 'redcap_data_access_group' GROUP BY field_name
UNION ALL
SELECT 'redcap_data_access_group', CAST(max(position) + 1 AS INTEGER) FROM dictionary
