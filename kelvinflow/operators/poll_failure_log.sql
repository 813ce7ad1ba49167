-- Every failed attempt that a poller makes, and whether the place was then given up for the round.
WITH tried AS (
  SELECT *, CASE WHEN status IS NULL THEN 'transport_error' WHEN status <> 200 THEN 'http_error'
                 WHEN body IS NULL OR NOT json_valid(body) THEN 'bad_body'
                 WHEN json_type(CASE WHEN json_valid(body) THEN body END) <> 'OBJECT' THEN 'bad_body' END AS reason
  FROM feed_responses WHERE attempt <= CASE feed WHEN 'weather' THEN 5 WHEN 'forecast' THEN 1 END
), used AS (
  SELECT *, min(CASE WHEN reason IS NULL THEN attempt END) OVER r AS ok_at, max(attempt) OVER r AS last_attempt
  FROM tried WINDOW r AS (PARTITION BY city, feed, round_start)
)
SELECT city, feed, round_start, attempt, requested_at, status, reason,
       ok_at IS NULL AND attempt = last_attempt AS skipped
FROM used WHERE reason IS NOT NULL AND (ok_at IS NULL OR attempt < ok_at)
