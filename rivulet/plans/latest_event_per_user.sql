-- Newest app event of every user that did not end with a tombstone.
WITH rec AS (
    SELECT DISTINCT ON (partition, "offset") topic, partition, "offset", "timestamp", key, value,
           CASE WHEN value IS NOT NULL THEN coalesce(try(decode(value)), decode(from_hex(replace(regexp_replace(regexp_replace(
               hex(value), '(..)', '\1 ', 'g'), '([C-D][0-9A-F]) ([0-7][0-9A-F]|[C-F][0-9A-F])', 'EF BF BD \2', 'g'), ' ', '')))) END AS s
    FROM message_log
    WHERE topic = 'app-events'
),
newest AS (
    SELECT decode(key) AS key_str, arg_max((s, "timestamp"), ("timestamp", partition, "offset")) AS r FROM rec
    WHERE key IS NOT NULL GROUP BY 1
),
found AS (SELECT key_str, r[1] AS event, r[2] AS logged_at, CASE WHEN json_valid(r[1]) AND json_type(r[1]) = 'OBJECT' THEN r[1] END AS js FROM newest)
SELECT key_str, event, CASE WHEN json_type(js, '$.eventType') = 'VARCHAR' THEN json_extract_string(js, '$.eventType') END AS event_type,
       logged_at
FROM found WHERE event IS NOT NULL
