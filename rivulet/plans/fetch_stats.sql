-- Fetch latency and volume per partition per minute.
SELECT topic, partition, make_timestamp(CAST(floor(epoch_us(fetched_at) / 60000000) AS BIGINT) * 60000000) AS bucket_start,
       max(latency_ms) AS latency_max, avg(latency_ms) AS latency_mean, count(*) AS calls,
       CAST(sum(messages) AS BIGINT) AS messages
FROM fetch_metrics GROUP BY ALL
