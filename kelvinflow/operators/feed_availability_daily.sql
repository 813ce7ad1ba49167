-- Poll rounds per place, feed and day, with the share that ended with a usable answer.
WITH tried AS (
  SELECT city, feed, round_start, attempt,
         CASE WHEN status = 200 AND json_valid(body) AND json_type(body) = 'OBJECT' THEN 1 ELSE 0 END AS ok
  FROM feed_responses
  WHERE attempt <= CASE feed WHEN 'weather' THEN 5 WHEN 'forecast' THEN 1 END
), rounds AS (
  SELECT city, feed, round_start, max(ok) AS ok FROM tried GROUP BY 1, 2, 3
)
SELECT city, feed, CAST(round_start AS DATE) AS day, count(*) AS rounds, CAST(sum(ok) AS BIGINT) AS ok_rounds,
       sum(ok) / count(*) AS availability
FROM rounds GROUP BY 1, 2, 3
