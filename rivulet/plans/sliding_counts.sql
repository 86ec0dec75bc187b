-- Word counts over a 9 s window at every 3 s tick, with a 0 when a word leaves.
WITH lines AS (SELECT DISTINCT ON (line_id) * FROM sentence_log),
toks AS (SELECT line_id, source, partition, "offset", ts, CASE WHEN sentence IS NULL THEN []::VARCHAR[] WHEN sentence = '' THEN [''] WHEN rtrim(sentence, ' ') = '' THEN []::VARCHAR[]
                ELSE string_split(rtrim(sentence, ' '), ' ') END AS t FROM lines),
occ AS (
    SELECT line_id, source, partition, "offset", ts, CAST(unnest(range(len(t))) AS INTEGER) AS pos, unnest(t) AS word
    FROM toks
),
slots AS (SELECT word, CAST(floor(epoch_us(ts) / 3000000) AS BIGINT) AS slot, count(*) AS c FROM occ GROUP BY ALL),
bounds AS (SELECT min(slot) AS k0, max(slot) AS k1 FROM slots),
cand AS (SELECT DISTINCT word, slot + p AS tick FROM slots, range(0, 4) r(p)),
sliding AS (
    SELECT c.word, c.tick,
           CAST(coalesce((SELECT sum(s.c) FROM slots s WHERE s.word = c.word AND s.slot BETWEEN c.tick - 2 AND c.tick), 0) AS BIGINT) AS count,
           CAST(least(3, c.tick - b.k0 + 1) * 3 AS BIGINT) AS window_length_s
    FROM cand c, bounds b
)
SELECT word, make_timestamp((tick + 1) * 3000000) AS tick_end, count, window_length_s FROM sliding
