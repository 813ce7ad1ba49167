-- Each distinct payload's first delivery per topic.
SELECT topic, "partition", "offset", "timestamp", value FROM (
  SELECT *, row_number() OVER (PARTITION BY topic, value ORDER BY "timestamp", "partition", "offset") AS rn
  FROM feed_messages)
WHERE rn = 1
