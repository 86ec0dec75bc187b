-- Batches of 3 consecutive lines per partition.
WITH lines AS (SELECT DISTINCT ON (line_id) * FROM sentence_log),
numbered AS (
    SELECT *, (row_number() OVER (PARTITION BY partition ORDER BY "offset") - 1) // 3 + 1 AS txid FROM lines
)
SELECT partition, "offset", line_id, CAST(txid AS BIGINT) AS txid FROM numbered
