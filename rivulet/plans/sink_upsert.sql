-- The raw-event sink after merging in the new payloads.
WITH payloads AS (
    SELECT DISTINCT coalesce(try(decode(value)), decode(from_hex(replace(regexp_replace(regexp_replace(
               hex(value), '(..)', '\1 ', 'g'), '([C-D][0-9A-F]) ([0-7][0-9A-F]|[C-F][0-9A-F])', 'EF BF BD \2', 'g'), ' ', '')))) AS s
    FROM message_log
    WHERE topic = 'app-events' AND value IS NOT NULL
),
new AS (SELECT s AS event_object, CASE WHEN json_type((CASE WHEN json_valid(s) AND json_type(s) = 'OBJECT' THEN s END), '$.eventType') = 'VARCHAR' THEN json_extract_string((CASE WHEN json_valid(s) AND json_type(s) = 'OBJECT' THEN s END), '$.eventType') END AS event_type FROM payloads),
old AS (
    SELECT event_object, arg_max(event_type, (loaded_at, event_type IS NOT NULL, event_type)) AS event_type
    FROM ingested_events GROUP BY event_object
)
SELECT event_object, event_type FROM new
UNION ALL
SELECT event_object, event_type FROM old WHERE event_object NOT IN (SELECT event_object FROM new)
