WITH rows AS (SELECT *, count(*) AS n_rows FROM manifest GROUP BY ALL),
dest AS (SELECT s3DestinationBucket, s3DestinationPrefix, count(*) AS nd FROM rows GROUP BY ALL),
j AS (
  SELECT r.*, d.nd, [
    CASE WHEN r.molecular_id IS NULL OR r.molecular_id = '' THEN 'missing_record_tag' END,
    CASE WHEN r.molecular_id IS NOT NULL AND r.molecular_id <> ''
          AND r.molecular_id NOT IN (SELECT molecular_id FROM records) THEN 'unknown_record' END,
    CASE WHEN d.nd > 1 THEN 'shared_destination' END,
    CASE WHEN r.n_rows > 1 THEN 'repeated_row' END] AS reasons
  FROM rows r JOIN dest d ON r.s3DestinationBucket = d.s3DestinationBucket
                          AND r.s3DestinationPrefix = d.s3DestinationPrefix)
SELECT molecular_id, s3Bucket, s3Prefix, s3DestinationBucket, s3DestinationPrefix, reason, n_rows FROM (
  SELECT *, unnest(reasons) AS reason FROM j) WHERE reason IS NOT NULL
