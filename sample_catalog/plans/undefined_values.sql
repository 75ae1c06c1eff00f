WITH r AS (SELECT NULLIF(COLUMNS(lambda c: NOT suffix(c, '_complete') AND NOT prefix(c, 'data_is_')), '') FROM records),
m AS (SELECT DISTINCT Annotation, Value FROM (UNPIVOT r ON COLUMNS(*) INTO NAME Annotation VALUE Value)
      WHERE Value IS NOT NULL),
used AS (SELECT * FROM m WHERE Annotation IN (SELECT Annotation FROM definitions WHERE Type = 'categorical')),
missing AS (
  SELECT * FROM used u WHERE NOT EXISTS (
    SELECT 1 FROM definitions d WHERE d.Type = 'categorical' AND d.Annotation = u.Annotation AND d.Value = u.Value)),
attrs AS (SELECT DISTINCT Annotation, AnnotationDescription, Type, Category FROM definitions)
SELECT DISTINCT m.Value, m.Annotation, a.AnnotationDescription, a.Type, a.Category, '' AS ValueDescription
FROM missing m JOIN attrs a ON a.Annotation = m.Annotation
