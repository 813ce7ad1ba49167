-- Objects, counted objects and bytes per bucket and top-level folder.
WITH objects AS (
  SELECT DISTINCT ON (bucket, path) bucket, path, size FROM storage_objects
)
SELECT bucket,
       split_part(path, '/', 1) AS prefix,
       count(*) AS objects,
       count(CASE WHEN regexp_full_match(trim(size), '[+-]?[0-9]+') THEN 1 END) AS counted,
       CAST(coalesce(sum(CASE WHEN regexp_full_match(trim(size), '[+-]?[0-9]+')
                              THEN TRY_CAST(trim(size) AS BIGINT) END), 0) AS BIGINT) AS bytes
FROM objects
GROUP BY 1, 2
