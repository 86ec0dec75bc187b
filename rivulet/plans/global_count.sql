-- Records per api-ingest txid (first attempt) and the running total.
WITH drec AS (SELECT DISTINCT ON (topic, partition, "offset") * FROM message_log),
first AS (
    SELECT txid, topic, partition, arg_min(start_offset, attempt) AS s, arg_min(next_offset, attempt) AS n
    FROM batch_ranges WHERE consumer = 'api-ingest' GROUP BY ALL
),
per AS (
    SELECT f.txid, count(d."offset") AS batch_rows FROM first f LEFT JOIN drec d
      ON d.topic = f.topic AND d.partition = f.partition AND d."offset" >= f.s AND d."offset" < f.n
    GROUP BY f.txid
)
SELECT txid, batch_rows, CAST(sum(batch_rows) OVER (ORDER BY txid) AS BIGINT) AS total FROM per
