WITH r AS (SELECT NULLIF(COLUMNS(lambda c: NOT suffix(c, '_complete')), '') FROM records),
m AS (SELECT * FROM r AS __u UNPIVOT INCLUDE NULLS (value FOR field_name IN (COLUMNS(*)))),
n AS (SELECT count(*) AS n FROM records)
SELECT field_name, (SELECT n FROM n) AS n_records, count(value) AS n_filled, count(DISTINCT value) AS n_distinct,
       count(value) / (SELECT n FROM n)::DOUBLE AS fill_rate
FROM m GROUP BY field_name
