-- One row per distinct message body: its earliest copy and the copy count.
SELECT arg_min(topic_partition, (event_ts, topic_partition, topic_offset)) AS topic_partition,
       arg_min(topic_offset, (event_ts, topic_partition, topic_offset)) AS topic_offset,
       min(event_ts) AS event_ts, count(*) AS copies
FROM topic_records GROUP BY value
