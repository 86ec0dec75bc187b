-- Fetch calls, messages and bytes per topic partition.
SELECT topic, partition, count(*) AS calls, CAST(coalesce(sum(messages), 0) AS BIGINT) AS messages,
       CAST(coalesce(sum(bytes), 0) AS BIGINT) AS bytes
FROM fetch_metrics GROUP BY topic, partition
