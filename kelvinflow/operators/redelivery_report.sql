-- Payloads delivered more than once to a topic, with the first delivery and the number of copies.
SELECT topic,
       min(struct_pack(t := "timestamp", p := "partition", o := "offset")).p AS first_partition,
       min(struct_pack(t := "timestamp", p := "partition", o := "offset")).o AS first_offset,
       min("timestamp") AS first_time,
       count(*) AS copies,
       max("timestamp") AS last_time
FROM feed_messages
GROUP BY topic, value
HAVING count(*) >= 2
