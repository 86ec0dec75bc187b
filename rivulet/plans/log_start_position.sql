-- Records api-ingest still has to read from its saved offsets.
WITH drec AS (SELECT DISTINCT ON (topic, partition, "offset") * FROM message_log),
saved AS (
    SELECT topic, partition, arg_max(next_offset, (txid, attempt)) AS saved_offset
    FROM batch_ranges WHERE consumer = 'api-ingest' GROUP BY topic, partition
)
SELECT d.topic, d.partition, d."offset" FROM drec d JOIN saved s ON d.topic = s.topic AND d.partition = s.partition
WHERE d."offset" >= s.saved_offset
