-- Word occurrences per epoch-aligned 3-second slot.
WITH lines AS (SELECT DISTINCT ON (line_id) * FROM sentence_log),
toks AS (SELECT line_id, source, partition, "offset", ts, CASE WHEN sentence IS NULL THEN []::VARCHAR[] WHEN sentence = '' THEN [''] WHEN rtrim(sentence, ' ') = '' THEN []::VARCHAR[]
                ELSE string_split(rtrim(sentence, ' '), ' ') END AS t FROM lines),
occ AS (
    SELECT line_id, source, partition, "offset", ts, CAST(unnest(range(len(t))) AS INTEGER) AS pos, unnest(t) AS word
    FROM toks
),
slots AS (SELECT word, CAST(floor(epoch_us(ts) / 3000000) AS BIGINT) AS slot, count(*) AS c FROM occ GROUP BY ALL)
SELECT word, make_timestamp(slot * 3000000) AS slot_start, c AS count FROM slots
