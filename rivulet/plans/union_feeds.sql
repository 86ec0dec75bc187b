-- All rows of all feeds.
SELECT source, line_id, ts, sentence FROM sentence_log
