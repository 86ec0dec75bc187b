-- Every distinct app-events record, all columns unchanged.
SELECT DISTINCT ON (topic, partition, "offset") key, value, topic, partition, "offset", "timestamp"
FROM message_log WHERE topic = 'app-events'
