-- Users per ten events sent, after every batch that changes the number; a batch's last attempt counts.
WITH ranges AS (
    SELECT txid, topic, partition, arg_max((start_offset, next_offset), attempt) AS r
    FROM batch_ranges WHERE consumer = 'api-ingest' GROUP BY ALL
),
records AS (SELECT DISTINCT topic, partition, "offset", key FROM message_log WHERE key IS NOT NULL),
per_batch AS (
    SELECT txid, key, count(*) AS n FROM records JOIN ranges USING (topic, partition)
    WHERE "offset" >= r[1] AND "offset" < r[2] GROUP BY ALL
),
counts AS (SELECT txid, key, n, sum(n) OVER (PARTITION BY key ORDER BY txid) AS c FROM per_batch),
moves AS (
    SELECT txid, c // 10 AS bucket, 1 AS d FROM counts WHERE c = n OR c // 10 <> (c - n) // 10
    UNION ALL
    SELECT txid, (c - n) // 10, -1 FROM counts WHERE c > n AND c // 10 <> (c - n) // 10
),
sums AS (SELECT txid, bucket, sum(d) AS d FROM moves GROUP BY ALL)
SELECT txid, CAST(bucket AS BIGINT) AS bucket, CAST(sum(d) OVER (PARTITION BY bucket ORDER BY txid) AS BIGINT) AS users FROM sums
