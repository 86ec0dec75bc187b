-- Count of each requested word over lines up to the request time.
WITH lines AS (SELECT DISTINCT ON (line_id) * FROM sentence_log),
toks AS (SELECT line_id, source, partition, "offset", ts, CASE WHEN sentence IS NULL THEN []::VARCHAR[] WHEN sentence = '' THEN [''] WHEN rtrim(sentence, ' ') = '' THEN []::VARCHAR[]
                ELSE string_split(rtrim(sentence, ' '), ' ') END AS t FROM lines),
occ AS (
    SELECT line_id, source, partition, "offset", ts, CAST(unnest(range(len(t))) AS INTEGER) AS pos, unnest(t) AS word
    FROM toks
),
req AS (SELECT DISTINCT ON (request_id) * FROM lookup_requests WHERE function = 'words'),
rt AS (
    SELECT request_id, requested_at, CAST(unnest(range(len(t))) AS INTEGER) AS pos, unnest(t) AS word
    FROM (SELECT request_id, requested_at, CASE WHEN args IS NULL THEN []::VARCHAR[] WHEN args = '' THEN [''] WHEN rtrim(args, ' ') = '' THEN []::VARCHAR[]
                ELSE string_split(rtrim(args, ' '), ' ') END AS t FROM req)
)
SELECT rt.request_id, rt.pos, rt.word,
       CAST(nullif((SELECT count(*) FROM occ WHERE occ.word = rt.word AND occ.ts <= rt.requested_at), 0) AS BIGINT) AS count
FROM rt
