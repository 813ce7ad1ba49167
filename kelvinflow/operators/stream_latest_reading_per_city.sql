-- Latest reading per place and feed: greatest time, then latest delivery.
SELECT city, type, "timestamp", temperature AS temperature_k, description, topic, "partition", "offset" FROM (
  SELECT *, row_number() OVER (PARTITION BY city, type
                               ORDER BY "timestamp" DESC, append_time DESC, "partition" DESC, "offset" DESC) AS rn
  FROM flat WHERE city IS NOT NULL AND type IS NOT NULL AND "timestamp" IS NOT NULL)
WHERE rn = 1
