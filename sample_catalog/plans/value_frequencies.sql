WITH r AS (SELECT NULLIF(COLUMNS(*), '') FROM records),
m AS (SELECT Annotation, Value FROM (SELECT * FROM r AS __u UNPIVOT INCLUDE NULLS (Value FOR Annotation IN (COLUMNS(*))))
      WHERE Annotation IN (SELECT Annotation FROM definitions WHERE Type = 'categorical'))
SELECT Annotation, Value, count(*) AS n_records, count(*) / (SELECT count(*) FROM records)::DOUBLE AS share
FROM m GROUP BY Annotation, Value
