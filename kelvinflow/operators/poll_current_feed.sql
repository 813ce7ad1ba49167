-- Successful rounds of the weather feed (at most 5 attempt(s), first 200 answer that is a JSON object),
-- each payload tagged with type = weather_current.
WITH tried AS (
  SELECT city, round_start, attempt, body,
         CASE WHEN status = 200 AND json_valid(body) THEN json_type(body) = 'OBJECT' ELSE false END AS ok
  FROM feed_responses WHERE feed = 'weather' AND attempt <= 5
), firsts AS (
  SELECT city, round_start, min(attempt) AS attempt FROM tried WHERE ok GROUP BY 1, 2
)
SELECT t.city, t.round_start, CAST(attempt AS INTEGER) AS attempts, 'weather_current' AS topic,
       encode(CAST(json_merge_patch(CASE WHEN t.ok THEN t.body END, json_object('type', 'weather_current')) AS VARCHAR)) AS value
FROM tried t JOIN firsts f USING (city, round_start, attempt)
