-- Per topic and top-level field: messages having it and messages where it is JSON null;
-- values that are not JSON objects count only under _invalid_.
WITH m AS (
  SELECT topic, CAST(decode(value) AS VARCHAR) AS v FROM feed_messages
), p AS (
  SELECT topic, CASE WHEN json_valid(v) AND json_type(v) = 'OBJECT' THEN CAST(v AS JSON) END AS j FROM m
), fields AS (
  SELECT topic, j, unnest(json_keys(j)) AS field FROM p WHERE j IS NOT NULL
)
SELECT topic, field, count(*) AS present,
       count(*) FILTER (WHERE json_type(j, '$."' || replace(field, '"', '\"') || '"') = 'NULL') AS nulls
FROM fields GROUP BY 1, 2
UNION ALL
SELECT topic, '_invalid_' AS field, count(*) AS present, 0 AS nulls FROM p WHERE j IS NULL GROUP BY 1
