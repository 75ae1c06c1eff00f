WITH r AS (SELECT NULLIF(COLUMNS(lambda c: NOT suffix(c, '_complete') AND NOT prefix(c, 'data_is_')), '') FROM records)
SELECT DISTINCT Value, Annotation FROM (SELECT * FROM r AS __u UNPIVOT INCLUDE NULLS (Value FOR Annotation IN (COLUMNS(*))))
