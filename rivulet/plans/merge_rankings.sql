-- Per-feed top 10 rankings merged by replacement.
WITH lines AS (SELECT DISTINCT ON (line_id) * FROM sentence_log),
toks AS (SELECT line_id, source, partition, "offset", ts, CASE WHEN sentence IS NULL THEN []::VARCHAR[] WHEN sentence = '' THEN [''] WHEN rtrim(sentence, ' ') = '' THEN []::VARCHAR[]
                ELSE string_split(rtrim(sentence, ' '), ' ') END AS t FROM lines),
occ AS (
    SELECT line_id, source, partition, "offset", ts, CAST(unnest(range(len(t))) AS INTEGER) AS pos, unnest(t) AS word
    FROM toks
),
slots AS (SELECT source, word, CAST(floor(epoch_us(ts) / 3000000) AS BIGINT) AS slot, count(*) AS c FROM occ GROUP BY ALL),
bounds AS (SELECT source, min(slot) AS k0, max(slot) AS k1 FROM slots GROUP BY source),
cand AS (SELECT DISTINCT source, word, slot + p AS tick FROM slots, range(0, 4) r(p)),
sliding AS (
    SELECT c.source, c.word, c.tick,
           CAST(coalesce((SELECT sum(s.c) FROM slots s WHERE s.source = c.source AND s.word = c.word
                          AND s.slot BETWEEN c.tick - 2 AND c.tick), 0) AS BIGINT) AS count
    FROM cand c JOIN bounds b ON c.source = b.source AND c.tick <= b.k1
),
latest AS (SELECT source, word, arg_max(count, tick) AS count, max(tick) AS tick FROM sliding GROUP BY ALL),
part AS (
    SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY source ORDER BY count DESC, word) AS rn FROM latest) WHERE rn <= 10
),
merged AS (SELECT word, arg_max(count, (tick, count)) AS count, max(tick) AS tick FROM part GROUP BY word)
SELECT CAST(row_number() OVER (ORDER BY count DESC, word) AS INTEGER) AS rank, word, count,
       make_timestamp((tick + 1) * 3000000) AS tick_end
FROM merged WHERE count > 0 ORDER BY count DESC, word LIMIT 10
