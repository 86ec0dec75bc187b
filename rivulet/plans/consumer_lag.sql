-- Earliest, latest, emitted offsets and lag per consumer partition, with totals.
WITH heads AS (SELECT topic, partition, min("offset") AS earliest, max("offset") + 1 AS latest FROM message_log GROUP BY ALL),
cons AS (SELECT DISTINCT consumer, topic FROM batch_ranges),
rd AS (SELECT consumer, topic, partition, max(next_offset) AS nxt FROM batch_ranges GROUP BY ALL),
per AS (
    SELECT c.consumer, c.topic, h.partition, h.earliest, h.latest, coalesce(rd.nxt, h.earliest) AS emitted
    FROM cons c JOIN heads h ON h.topic = c.topic
    LEFT JOIN rd ON rd.consumer = c.consumer AND rd.topic = c.topic AND rd.partition = h.partition
)
SELECT consumer, topic, partition, earliest, latest, emitted, latest - emitted AS lag FROM per
UNION ALL
SELECT consumer, topic, NULL, CAST(sum(earliest) AS BIGINT), CAST(sum(latest) AS BIGINT), CAST(sum(emitted) AS BIGINT),
       CAST(sum(latest - emitted) AS BIGINT) FROM per GROUP BY consumer, topic
