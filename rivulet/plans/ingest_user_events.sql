-- Distinct app-event payloads with the integer user id read from each.
WITH payloads AS (
    SELECT DISTINCT coalesce(try(decode(value)), decode(from_hex(replace(regexp_replace(regexp_replace(
               hex(value), '(..)', '\1 ', 'g'), '([C-D][0-9A-F]) ([0-7][0-9A-F]|[C-F][0-9A-F])', 'EF BF BD \2', 'g'), ' ', '')))) AS s
    FROM message_log
    WHERE topic = 'app-events' AND value IS NOT NULL
)
SELECT coalesce(CASE WHEN json_type((CASE WHEN json_valid(s) AND json_type(s) = 'OBJECT' THEN s END), '$.userId') IN ('BIGINT', 'UBIGINT') THEN try_cast(json_extract_string((CASE WHEN json_valid(s) AND json_type(s) = 'OBJECT' THEN s END), '$.userId') AS INTEGER)
                WHEN json_type((CASE WHEN json_valid(s) AND json_type(s) = 'OBJECT' THEN s END), '$.userId') = 'DOUBLE' THEN try_cast(trunc(json_extract((CASE WHEN json_valid(s) AND json_type(s) = 'OBJECT' THEN s END), '$.userId')::DOUBLE) AS INTEGER)
                WHEN json_type((CASE WHEN json_valid(s) AND json_type(s) = 'OBJECT' THEN s END), '$.userId') = 'VARCHAR' AND regexp_full_match(json_extract_string((CASE WHEN json_valid(s) AND json_type(s) = 'OBJECT' THEN s END), '$.userId'), '[+-]?[0-9]+')
                     THEN try_cast(json_extract_string((CASE WHEN json_valid(s) AND json_type(s) = 'OBJECT' THEN s END), '$.userId') AS INTEGER) END, -1) AS userid,
       s AS event
FROM payloads
