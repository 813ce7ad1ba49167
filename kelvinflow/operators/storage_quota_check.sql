-- Total counted object bytes over all buckets against a 5 GiB quota (one row).
WITH objects AS (
  SELECT DISTINCT ON (bucket, path) bucket, path, size FROM storage_objects
), sized AS (
  SELECT CASE WHEN regexp_full_match(trim(size), '[+-]?[0-9]+') THEN TRY_CAST(trim(size) AS BIGINT) END AS b
  FROM objects
)
SELECT CAST(coalesce(sum(b), 0) AS BIGINT) AS total_bytes,
       coalesce(sum(b), 0) / 1073741824.0 AS usage_gib,
       5.0 AS limit_gib,
       coalesce(sum(b), 0) / 1073741824.0 > 5.0 AS over_quota,
       count(b) AS counted,
       count(*) - count(b) AS skipped
FROM sized
