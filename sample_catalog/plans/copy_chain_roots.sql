WITH RECURSIVE kept AS (
  SELECT copy_to AS node, copy_from AS parent FROM (
    SELECT *, row_number() OVER (PARTITION BY copy_to ORDER BY requested_at DESC, pair_id DESC) AS rn
    FROM copy_pairs WHERE copy_from IS NOT NULL AND copy_from <> copy_to) WHERE rn = 1),
walk AS (
  SELECT node, node AS cur, 0 AS depth, [node] AS path, false AS cyc FROM kept
  UNION ALL
  SELECT w.node, k.parent, w.depth + 1, list_append(w.path, k.parent), list_contains(w.path, k.parent)
  FROM walk w JOIN kept k ON k.node = w.cur WHERE NOT w.cyc)
SELECT node AS molecular_id, CASE WHEN cyc THEN NULL ELSE cur END AS root,
       CAST(CASE WHEN cyc THEN NULL ELSE depth END AS INTEGER) AS depth, cyc AS in_cycle
FROM (SELECT *, row_number() OVER (PARTITION BY node ORDER BY depth DESC) AS rn FROM walk) WHERE rn = 1
