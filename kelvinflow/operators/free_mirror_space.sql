-- The oldest mirrored files whose deletion brings usage down to half of what it is.
WITH objects AS (
  SELECT DISTINCT ON (bucket, path) bucket, path, updated,
         CAST(coalesce(CASE WHEN regexp_full_match(trim(size), '[+-]?[0-9]+') THEN TRY_CAST(trim(size) AS BIGINT) END, 0)
              AS BIGINT) AS size_bytes
  FROM storage_objects
), totals AS (
  SELECT CAST(sum(size_bytes) AS BIGINT) AS total, sum(size_bytes) / 2 / 1073741824 AS limit_gib FROM objects
), ordered AS (
  SELECT bucket, path, updated, size_bytes, limit_gib,
         CAST(total - sum(size_bytes) OVER (ORDER BY updated NULLS FIRST, bucket, path) AS BIGINT) AS usage_after_bytes
  FROM objects, totals WHERE path LIKE 'raw\_weather\_data/%' ESCAPE '\'
)
SELECT * FROM ordered WHERE (usage_after_bytes + size_bytes) / 1073741824 > limit_gib
