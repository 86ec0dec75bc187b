-- Escaped pipe-delimited lines of the raw-event sink table.
SELECT coalesce(replace(replace(replace(replace(event_object, '\', '\\'), '|', '\|'), chr(10), '\n'), chr(13), '\r'), '\N')
       || '|' ||
       coalesce(replace(replace(replace(replace(event_type, '\', '\\'), '|', '\|'), chr(10), '\n'), chr(13), '\r'), '\N') AS line
FROM ingested_events
