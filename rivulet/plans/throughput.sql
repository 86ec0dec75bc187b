-- Cumulative records per second since each topic's first record, per 5 s bucket.
WITH d AS (SELECT DISTINCT ON (topic, partition, "offset") topic, "timestamp" FROM message_log),
st AS (SELECT topic, min("timestamp") AS s FROM d GROUP BY topic),
b AS (SELECT topic, CAST(floor(epoch_us("timestamp") / 5000000) AS BIGINT) AS bk, count(*) AS n FROM d GROUP BY ALL),
c AS (SELECT b.*, sum(n) OVER (PARTITION BY topic ORDER BY bk) AS cum FROM b)
SELECT c.topic, make_timestamp(bk * 5000000) AS bucket_start, n AS rows_in_bucket, CAST(cum AS BIGINT) AS cumulative,
       ((bk + 1) * 5000000 - epoch_us(st.s)) / 1000000.0 AS elapsed_s,
       cum / (((bk + 1) * 5000000 - epoch_us(st.s)) / 1000000.0) AS rate
FROM c JOIN st ON c.topic = st.topic
