-- Records a replayed batch added or dropped against its first attempt.
WITH rep AS (
    SELECT consumer, txid, count(DISTINCT attempt) AS attempts, min(attempt) AS fa, max(attempt) AS la
    FROM batch_ranges GROUP BY ALL HAVING count(DISTINCT attempt) > 1
),
cover AS (
    SELECT r.consumer, r.txid, r.attempts, a.run, b.topic, b.partition,
           arg_max(b.start_offset, b.attempt) AS s, arg_max(b.next_offset, b.attempt) AS n
    FROM rep r
    JOIN (SELECT consumer, txid, unnest([fa, la]) AS run FROM rep) a ON a.consumer = r.consumer AND a.txid = r.txid
    JOIN batch_ranges b ON b.consumer = r.consumer AND b.txid = r.txid AND b.attempt <= a.run
    GROUP BY ALL
),
ids AS (SELECT DISTINCT topic, partition, "offset" FROM message_log),
cov AS (
    SELECT c.consumer, c.txid, c.attempts, i.topic, i.partition, i."offset",
           max(CASE WHEN c.run = r.fa THEN 1 ELSE 0 END) AS f, max(CASE WHEN c.run = r.la THEN 1 ELSE 0 END) AS l
    FROM cover c JOIN rep r ON r.consumer = c.consumer AND r.txid = c.txid
    JOIN ids i ON i.topic = c.topic AND i.partition = c.partition AND i."offset" >= c.s AND i."offset" < c.n
    GROUP BY ALL
)
SELECT r.consumer, r.txid, CAST(r.attempts AS BIGINT) AS attempts,
       CAST(coalesce(sum(f), 0) AS BIGINT) AS first_records, CAST(coalesce(sum(l), 0) AS BIGINT) AS last_records,
       count(*) FILTER (WHERE l = 1 AND f = 0) AS added, count(*) FILTER (WHERE f = 1 AND l = 0) AS dropped
FROM rep r JOIN cov c ON c.consumer = r.consumer AND c.txid = r.txid
GROUP BY r.consumer, r.txid, r.attempts
