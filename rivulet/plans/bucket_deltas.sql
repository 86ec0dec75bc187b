-- Signed moves between count buckets of 10 per batch.
WITH lines AS (SELECT DISTINCT ON (line_id) * FROM sentence_log),
numbered AS (
    SELECT *, (row_number() OVER (PARTITION BY partition ORDER BY "offset") - 1) // 3 + 1 AS txid FROM lines
),
toks AS (SELECT txid, CASE WHEN sentence IS NULL THEN []::VARCHAR[] WHEN sentence = '' THEN [''] WHEN rtrim(sentence, ' ') = '' THEN []::VARCHAR[]
                ELSE string_split(rtrim(sentence, ' '), ' ') END AS t FROM numbered),
occ AS (SELECT txid, unnest(t) AS word FROM toks),
per AS (SELECT txid, word, count(*) AS n FROM occ GROUP BY ALL),
cwp AS (
    SELECT CAST(txid AS BIGINT) AS txid, word,
           CAST(sum(n) OVER (PARTITION BY word ORDER BY txid) AS BIGINT) AS count,
           CAST(sum(n) OVER (PARTITION BY word ORDER BY txid) - n AS BIGINT) AS prev
    FROM per
),
deltas AS (
    SELECT txid, word, count // 10 AS bucket, 1 AS delta FROM cwp WHERE prev = 0 OR prev // 10 <> count // 10
    UNION ALL
    SELECT txid, word, prev // 10 AS bucket, -1 AS delta FROM cwp WHERE prev > 0 AND prev // 10 <> count // 10
)
SELECT txid, word, CAST(bucket AS BIGINT) AS bucket, CAST(delta AS INTEGER) AS delta FROM deltas
