-- Every word with the numbers from 1 to its number of occurrences.
WITH lines AS (SELECT DISTINCT ON (line_id) * FROM sentence_log),
toks AS (SELECT CASE WHEN sentence IS NULL THEN []::VARCHAR[] WHEN sentence = '' THEN [''] WHEN rtrim(sentence, ' ') = '' THEN []::VARCHAR[]
                ELSE string_split(rtrim(sentence, ' '), ' ') END AS t FROM lines),
occ AS (SELECT unnest(t) AS word FROM toks)
SELECT word, row_number() OVER (PARTITION BY word) AS count FROM occ
