WITH keys AS (SELECT DISTINCT molecular_id AS k FROM records),
t AS (SELECT copy_to, count(*) AS n FROM copy_pairs GROUP BY copy_to),
checks AS (
  SELECT p.pair_id, [
    CASE WHEN p.copy_from IS NULL THEN 'missing_source' END,
    CASE WHEN p.copy_from IS NOT NULL AND p.copy_from NOT IN (SELECT k FROM keys) THEN 'unknown_source' END,
    CASE WHEN p.copy_to NOT IN (SELECT k FROM keys) THEN 'unknown_target' END,
    CASE WHEN p.copy_from = p.copy_to THEN 'self_copy' END,
    CASE WHEN (SELECT n FROM t WHERE t.copy_to = p.copy_to) > 1 THEN 'repeated_target' END,
    CASE WHEN len(list_filter(p.annotation_types,
              lambda x: x NOT IN ('submission', 'study', 'subject', 'biospecimen', 'assaymaterial', 'genomics'))) > 0
         THEN 'bad_type' END,
    CASE WHEN EXISTS (SELECT 1 FROM copy_pairs q WHERE q.copy_to = p.copy_from AND q.pair_id <> p.pair_id)
         THEN 'chained' END] AS reasons
  FROM copy_pairs p)
SELECT pair_id, reason FROM (SELECT pair_id, unnest(reasons) AS reason FROM checks) WHERE reason IS NOT NULL
