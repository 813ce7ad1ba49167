-- Attempts used and outcome per poll round: 5 attempts for weather, 1 for forecast,
-- stopping at the first 200 answer whose body is a JSON object.
WITH tried AS (
  SELECT city, feed, round_start, attempt, status,
         CASE WHEN status IS NULL THEN 'transport_error'
              WHEN status <> 200 THEN 'http_error'
              WHEN json_valid(body) AND json_type(body) = 'OBJECT' THEN 'ok'
              ELSE 'bad_body' END AS outcome
  FROM feed_responses
  WHERE attempt <= CASE feed WHEN 'weather' THEN 5 WHEN 'forecast' THEN 1 END
), firsts AS (
  SELECT city, feed, round_start, min(CASE WHEN outcome = 'ok' THEN attempt END) AS ok_at
  FROM tried GROUP BY 1, 2, 3
), used AS (
  SELECT t.* FROM tried t JOIN firsts f USING (city, feed, round_start)
  WHERE f.ok_at IS NULL OR t.attempt <= f.ok_at
)
SELECT city, feed, round_start, CAST(count(*) AS INTEGER) AS attempts,
       max(struct_pack(a := attempt, o := outcome, s := status)).o AS outcome,
       max(struct_pack(a := attempt, o := outcome, s := status)).s AS last_status
FROM used GROUP BY 1, 2, 3
