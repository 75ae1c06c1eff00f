WITH d AS (SELECT NULLIF(subject_id, '') AS subject_id, NULLIF(study_name, '') AS a, NULLIF(sex, '') AS b,
                  NULLIF(diagnosis, '') AS c FROM submissions),
t AS (SELECT subject_id, a, b, c, count(*) AS n FROM d GROUP BY ALL)
SELECT subject_id, count(*) AS n_tuples, CAST(sum(n) AS BIGINT) AS n_rows FROM t GROUP BY subject_id HAVING count(*) >= 2
