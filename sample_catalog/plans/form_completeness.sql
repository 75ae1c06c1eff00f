WITH long AS (
  SELECT k, g, field_name, v FROM (SELECT * FROM (SELECT molecular_id AS k, NULLIF(redcap_data_access_group, '') AS g, * FROM records) AS __u UNPIVOT INCLUDE NULLS (v FOR field_name IN (COLUMNS(* EXCLUDE (k, g)))))),
f AS (SELECT DISTINCT form_name, field_name FROM dictionary WHERE form_name IS NOT NULL),
per AS (
  SELECT l.k, l.g, f.form_name, bool_and(l.v IS NOT NULL AND l.v <> '') AS complete
  FROM long l JOIN f ON f.field_name = l.field_name GROUP BY ALL)
SELECT g AS redcap_data_access_group, form_name, count(*) AS n_records, count_if(complete) AS n_complete,
       count_if(complete) / count(*)::DOUBLE AS share
FROM per GROUP BY ALL
