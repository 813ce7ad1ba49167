-- Poll rounds per place and feed: successful, failed, and mean attempts used.
WITH tried AS (
  SELECT city, feed, round_start, attempt,
         CASE WHEN status = 200 AND json_valid(body) AND json_type(body) = 'OBJECT' THEN 1 ELSE 0 END AS ok
  FROM feed_responses
  WHERE attempt <= CASE feed WHEN 'weather' THEN 5 WHEN 'forecast' THEN 1 END
), rounds AS (
  SELECT city, feed, round_start, min(CASE WHEN ok = 1 THEN attempt END) AS ok_at, count(*) AS tried
  FROM tried GROUP BY 1, 2, 3
)
SELECT city, feed, count(*) AS rounds, count(ok_at) AS ok_rounds, count(*) - count(ok_at) AS failed_rounds,
       avg(coalesce(ok_at, tried)) AS avg_attempts
FROM rounds GROUP BY 1, 2
