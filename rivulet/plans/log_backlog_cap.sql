-- Start offset per api-ingest partition with a backlog cap of 100000.
WITH heads AS (
    SELECT topic, partition, max("offset") + 1 AS head_offset FROM message_log
    WHERE topic IN (SELECT topic FROM batch_ranges WHERE consumer = 'api-ingest') GROUP BY topic, partition
),
saved AS (
    SELECT topic, partition, arg_max(next_offset, (txid, attempt)) AS saved_offset
    FROM batch_ranges WHERE consumer = 'api-ingest' GROUP BY topic, partition
),
j AS (
    SELECT h.topic, h.partition, s.saved_offset, h.head_offset,
           CASE WHEN s.saved_offset IS NULL OR s.saved_offset <= 0 OR h.head_offset - s.saved_offset > 100000
                THEN h.head_offset ELSE s.saved_offset END AS start_offset
    FROM heads h LEFT JOIN saved s ON h.topic = s.topic AND h.partition = s.partition
)
SELECT topic, partition, saved_offset, head_offset, start_offset,
       (saved_offset IS NULL OR start_offset <> saved_offset) AS reset
FROM j
