WITH names AS (
  SELECT column_name AS Annotation FROM (DESCRIBE records)
  WHERE NOT suffix(column_name, '_complete') AND NOT prefix(column_name, 'data_is_')),
others AS (
  SELECT Annotation FROM names
  WHERE Annotation NOT IN (SELECT Annotation FROM definitions WHERE Type = 'categorical' AND Annotation IS NOT NULL)),
cand AS (
  SELECT o.Annotation FROM others o
  WHERE NOT EXISTS (SELECT 1 FROM definitions d WHERE d.Annotation = o.Annotation)
     OR EXISTS (SELECT 1 FROM definitions d WHERE d.Annotation = o.Annotation AND d.AnnotationDescription IS NULL)),
attrs AS (SELECT DISTINCT Annotation, AnnotationDescription, Type, Category FROM definitions)
SELECT DISTINCT c.Annotation, a.AnnotationDescription, a.Type, a.Category, '' AS Value, '' AS ValueDescription
FROM cand c LEFT JOIN attrs a ON a.Annotation = c.Annotation
