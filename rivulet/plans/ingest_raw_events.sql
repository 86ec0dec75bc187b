-- Distinct decoded app-event payloads not yet in the sink, with their event type.
WITH payloads AS (
    SELECT DISTINCT coalesce(try(decode(value)), decode(from_hex(replace(regexp_replace(regexp_replace(
               hex(value), '(..)', '\1 ', 'g'), '([C-D][0-9A-F]) ([0-7][0-9A-F]|[C-F][0-9A-F])', 'EF BF BD \2', 'g'), ' ', '')))) AS s
    FROM message_log
    WHERE topic = 'app-events' AND value IS NOT NULL
)
SELECT s AS event_object, CASE WHEN json_type((CASE WHEN json_valid(s) AND json_type(s) = 'OBJECT' THEN s END), '$.eventType') = 'VARCHAR' THEN json_extract_string((CASE WHEN json_valid(s) AND json_type(s) = 'OBJECT' THEN s END), '$.eventType') END AS event_type
FROM payloads
WHERE s NOT IN (SELECT event_object FROM ingested_events)
