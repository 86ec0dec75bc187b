-- Log records of every recorded batch range and attempt.
WITH drec AS (SELECT DISTINCT ON (topic, partition, "offset") * FROM message_log)
SELECT b.consumer, b.txid, b.attempt, b.topic, b.partition, d."offset", d.value
FROM batch_ranges b JOIN drec d ON d.topic = b.topic AND d.partition = b.partition
 AND d."offset" >= b.start_offset AND d."offset" < b.next_offset
