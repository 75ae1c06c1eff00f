SELECT coalesce(a.Annotation, v.Annotation) AS Annotation, a.AnnotationDescription, a.Type, a.Category,
       v.Value, v.ValueDescription, v.bioScale, v.centralDogma, v.genomeScale, v.DiseaseSpecific
FROM vocab_annotations a FULL OUTER JOIN vocab_values v ON a.Annotation IS NOT DISTINCT FROM v.Annotation
