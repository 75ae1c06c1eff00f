WITH r AS (SELECT NULLIF(COLUMNS(*), '') FROM records),
m AS (SELECT Annotation, Value FROM (UNPIVOT r ON COLUMNS(*) INTO NAME Annotation VALUE Value)
      WHERE Annotation IN (SELECT Annotation FROM definitions WHERE Type = 'categorical') AND Value IS NOT NULL),
c AS (SELECT Annotation, Value, count(*) AS est_count FROM m GROUP BY ALL)
SELECT Annotation, Value, est_count FROM (
  SELECT *, row_number() OVER (PARTITION BY Annotation ORDER BY est_count DESC, Value) AS rn FROM c)
WHERE rn <= 5
