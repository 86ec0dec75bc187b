-- Sum of stored word counts of each words request.
WITH lines AS (SELECT DISTINCT ON (line_id) * FROM sentence_log),
toks AS (SELECT line_id, source, partition, "offset", ts, CASE WHEN sentence IS NULL THEN []::VARCHAR[] WHEN sentence = '' THEN [''] WHEN rtrim(sentence, ' ') = '' THEN []::VARCHAR[]
                ELSE string_split(rtrim(sentence, ' '), ' ') END AS t FROM lines),
occ AS (
    SELECT line_id, source, partition, "offset", ts, CAST(unnest(range(len(t))) AS INTEGER) AS pos, unnest(t) AS word
    FROM toks
),
wc AS (SELECT word, count(*) AS c FROM occ GROUP BY word),
req AS (SELECT DISTINCT ON (request_id) * FROM lookup_requests WHERE function = 'words'),
rt AS (SELECT request_id, unnest(CASE WHEN args IS NULL THEN []::VARCHAR[] WHEN args = '' THEN [''] WHEN rtrim(args, ' ') = '' THEN []::VARCHAR[]
                ELSE string_split(rtrim(args, ' '), ' ') END) AS word FROM req)
SELECT r.request_id, CAST(coalesce((SELECT sum(coalesce(wc.c, 0)) FROM rt LEFT JOIN wc ON rt.word = wc.word
                                    WHERE rt.request_id = r.request_id), 0) AS BIGINT) AS total
FROM req r
