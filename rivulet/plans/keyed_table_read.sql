-- Look each distinct app-event payload up in the sink table.
WITH payloads AS (
    SELECT DISTINCT coalesce(try(decode(value)), decode(from_hex(replace(regexp_replace(regexp_replace(
               hex(value), '(..)', '\1 ', 'g'), '([C-D][0-9A-F]) ([0-7][0-9A-F]|[C-F][0-9A-F])', 'EF BF BD \2', 'g'), ' ', '')))) AS s
    FROM message_log
    WHERE topic = 'app-events' AND value IS NOT NULL
),
old AS (
    SELECT event_object, arg_max(event_type, (loaded_at, event_type IS NOT NULL, event_type)) AS event_type
    FROM ingested_events GROUP BY event_object
)
SELECT p.s AS event_object, o.event_object IS NOT NULL AS found, o.event_type
FROM payloads p LEFT JOIN old o ON p.s = o.event_object
