-- Fetch calls at least 20 times slower than their partition's median latency.
WITH med AS (SELECT topic, partition, quantile_cont(latency_ms, 0.5) AS m FROM fetch_metrics GROUP BY ALL)
SELECT f.topic, f.partition, f.fetched_at, f.latency_ms, f.messages
FROM fetch_metrics f JOIN med ON f.topic = med.topic AND f.partition = med.partition
WHERE f.latency_ms >= med.m * 20
