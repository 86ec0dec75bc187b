-- Coverage, gaps, re-reads, replays and unread records per consumer partition.
WITH last AS (
    SELECT consumer, topic, partition, txid, arg_max(start_offset, attempt) AS s, arg_max(next_offset, attempt) AS n
    FROM batch_ranges GROUP BY ALL
),
meta AS (SELECT consumer, topic, partition, max(n) AS consumed_to FROM last GROUP BY ALL),
offs AS (
    SELECT m.consumer, m.topic, m.partition, o AS off FROM meta m, range(0, m.consumed_to) r(o)
),
depth AS (
    SELECT o.consumer, o.topic, o.partition, o.off,
           (SELECT count(DISTINCT l.txid) FROM last l WHERE l.consumer = o.consumer AND l.partition = o.partition
              AND l.topic = o.topic AND o.off >= l.s AND o.off < l.n) AS d
    FROM offs o
),
cov AS (
    SELECT consumer, topic, partition, count(*) FILTER (WHERE d >= 1) AS covered, count(*) FILTER (WHERE d >= 2) AS reread
    FROM depth GROUP BY ALL
),
rep AS (
    SELECT consumer, topic, partition, count(*) FILTER (WHERE na > 1) AS replayed
    FROM (SELECT consumer, topic, partition, txid, count(DISTINCT attempt) AS na FROM batch_ranges GROUP BY ALL) GROUP BY ALL
),
drec AS (SELECT DISTINCT topic, partition, "offset" FROM message_log)
SELECT m.consumer, m.topic, m.partition, m.consumed_to,
       CAST(coalesce(c.covered, 0) AS BIGINT) AS covered,
       CAST(m.consumed_to - coalesce(c.covered, 0) AS BIGINT) AS gaps,
       CAST(coalesce(c.reread, 0) AS BIGINT) AS reread,
       CAST(coalesce(r.replayed, 0) AS BIGINT) AS replayed_batches,
       CAST((SELECT count(*) FROM drec WHERE drec.topic = m.topic AND drec.partition = m.partition
             AND drec."offset" >= m.consumed_to) AS BIGINT) AS unread
FROM meta m
LEFT JOIN cov c ON c.consumer = m.consumer AND c.topic = m.topic AND c.partition = m.partition
LEFT JOIN rep r ON r.consumer = m.consumer AND r.topic = m.topic AND r.partition = m.partition
