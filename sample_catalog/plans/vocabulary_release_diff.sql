WITH new AS (
  SELECT coalesce(a.Annotation, v.Annotation) AS Annotation, a.AnnotationDescription, a.Type, a.Category,
         v.Value, v.ValueDescription, v.bioScale, v.centralDogma, v.genomeScale, v.DiseaseSpecific
  FROM vocab_annotations a FULL OUTER JOIN vocab_values v ON a.Annotation IS NOT DISTINCT FROM v.Annotation),
oa AS (
  SELECT Annotation, list_sort(list(DISTINCT {'d': AnnotationDescription, 't': Type, 'c': Category})) AS attrs,
         list_sort(list_distinct(list(AnnotationDescription))) AS descs
  FROM definitions WHERE Annotation IS NOT NULL GROUP BY Annotation),
na AS (
  SELECT Annotation, list_sort(list(DISTINCT {'d': AnnotationDescription, 't': Type, 'c': Category})) AS attrs,
         list_sort(list_distinct(list(AnnotationDescription))) AS descs
  FROM new WHERE Annotation IS NOT NULL GROUP BY Annotation),
ov AS (
  SELECT Annotation, Value, list_sort(list(DISTINCT {'d': ValueDescription, 'b': bioScale, 'c': centralDogma,
                                                      'g': genomeScale, 's': DiseaseSpecific})) AS attrs,
         list_sort(list_distinct(list(ValueDescription))) AS descs
  FROM definitions WHERE Annotation IS NOT NULL AND Value IS NOT NULL GROUP BY ALL),
nv AS (
  SELECT Annotation, Value, list_sort(list(DISTINCT {'d': ValueDescription, 'b': bioScale, 'c': centralDogma,
                                                      'g': genomeScale, 's': DiseaseSpecific})) AS attrs,
         list_sort(list_distinct(list(ValueDescription))) AS descs
  FROM new WHERE Annotation IS NOT NULL AND Value IS NOT NULL GROUP BY ALL)
SELECT * FROM (
  SELECT 'annotation' AS level, coalesce(oa.Annotation, na.Annotation) AS Annotation, CAST(NULL AS VARCHAR) AS Value,
         CASE WHEN oa.Annotation IS NULL THEN 'added' WHEN na.Annotation IS NULL THEN 'removed'
              WHEN oa.attrs <> na.attrs THEN 'changed' END AS change,
         oa.descs AS old_descriptions, na.descs AS new_descriptions
  FROM oa FULL OUTER JOIN na ON oa.Annotation = na.Annotation
  UNION ALL
  SELECT 'value', coalesce(ov.Annotation, nv.Annotation), coalesce(ov.Value, nv.Value),
         CASE WHEN ov.Annotation IS NULL THEN 'added' WHEN nv.Annotation IS NULL THEN 'removed'
              WHEN ov.attrs <> nv.attrs THEN 'changed' END,
         ov.descs, nv.descs
  FROM ov FULL OUTER JOIN nv ON ov.Annotation = nv.Annotation AND ov.Value = nv.Value)
WHERE change IS NOT NULL
