WITH d AS (
  SELECT molecular_id, NULLIF(assay_material_id, '') AS a, NULLIF(sequencing_platform, '') AS p,
         NULLIF(library_strategy, '') AS l, NULLIF(read_length, '') AS r, NULLIF(genome_build, '') AS g
  FROM records),
grp AS (
  SELECT a, p, l, r, g, count(*) AS group_size, min(molecular_id) AS first_id
  FROM d WHERE a IS NOT NULL GROUP BY ALL HAVING count(*) >= 2)
SELECT d.molecular_id, d.a AS assay_material_id, grp.group_size, grp.first_id
FROM d JOIN grp ON d.a = grp.a AND d.p IS NOT DISTINCT FROM grp.p AND d.l IS NOT DISTINCT FROM grp.l
  AND d.r IS NOT DISTINCT FROM grp.r AND d.g IS NOT DISTINCT FROM grp.g
