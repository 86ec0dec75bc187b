-- Extracted app events with session, type and time all present.
WITH rec AS (
    SELECT DISTINCT ON (partition, "offset") topic, partition, "offset", "timestamp", key, value,
           CASE WHEN value IS NOT NULL THEN coalesce(try(decode(value)), decode(from_hex(replace(regexp_replace(regexp_replace(
               hex(value), '(..)', '\1 ', 'g'), '([C-D][0-9A-F]) ([0-7][0-9A-F]|[C-F][0-9A-F])', 'EF BF BD \2', 'g'), ' ', '')))) END AS s
    FROM message_log
    WHERE topic = 'app-events'
),
obj AS (
    SELECT *, CASE WHEN json_valid(s) THEN json_type(s) = 'OBJECT' ELSE false END AS is_obj FROM rec
),
oj AS (
    SELECT *, CASE WHEN is_obj THEN s END AS js FROM obj
),
fld AS (
    SELECT *,
           CASE WHEN is_obj THEN CASE WHEN json_type(js, '$.userId') IN ('BIGINT', 'UBIGINT') THEN try_cast(json_extract_string(js, '$.userId') AS INTEGER)
                WHEN json_type(js, '$.userId') = 'DOUBLE' THEN try_cast(trunc(json_extract(js, '$.userId')::DOUBLE) AS INTEGER)
                WHEN json_type(js, '$.userId') = 'VARCHAR' AND regexp_full_match(json_extract_string(js, '$.userId'), '[+-]?[0-9]+')
                     THEN try_cast(json_extract_string(js, '$.userId') AS INTEGER) END END AS f_uid,
           CASE WHEN is_obj THEN CASE WHEN json_type(js, '$.appSessionId') = 'VARCHAR' THEN json_extract_string(js, '$.appSessionId') END END AS f_sess,
           CASE WHEN is_obj THEN CASE WHEN json_type(js, '$.eventId') IN ('BIGINT', 'UBIGINT') THEN try_cast(json_extract_string(js, '$.eventId') AS INTEGER)
                WHEN json_type(js, '$.eventId') = 'DOUBLE' THEN try_cast(trunc(json_extract(js, '$.eventId')::DOUBLE) AS INTEGER)
                WHEN json_type(js, '$.eventId') = 'VARCHAR' AND regexp_full_match(json_extract_string(js, '$.eventId'), '[+-]?[0-9]+')
                     THEN try_cast(json_extract_string(js, '$.eventId') AS INTEGER) END END AS f_eid,
           CASE WHEN is_obj THEN CASE WHEN json_type(js, '$.eventType') = 'VARCHAR' THEN json_extract_string(js, '$.eventType') END END AS f_type,
           CASE WHEN is_obj THEN CASE WHEN json_type(js, '$.timestamp') = 'VARCHAR' THEN json_extract_string(js, '$.timestamp') END END AS f_ts
    FROM oj
),
api AS (
    SELECT partition, "offset", "timestamp", value, is_obj, s AS event,
           coalesce(f_uid, -1) AS user_id,
           CASE WHEN f_uid IS NOT NULL THEN f_sess END AS app_session_id,
           CASE WHEN f_uid IS NOT NULL AND f_sess IS NOT NULL THEN coalesce(f_eid, -1) ELSE -1 END AS event_id,
           CASE WHEN f_uid IS NOT NULL AND f_sess IS NOT NULL AND f_eid IS NOT NULL THEN f_type END AS event_type,
           CASE WHEN f_uid IS NOT NULL AND f_sess IS NOT NULL AND f_eid IS NOT NULL AND f_type IS NOT NULL
                THEN CASE WHEN try_cast(regexp_extract(f_ts, '(?s)^.*\(([0-9]+)', 1) AS BIGINT) <= 253402300799
                THEN make_timestamp(try_cast(regexp_extract(f_ts, '(?s)^.*\(([0-9]+)', 1) AS BIGINT) * 1000000) END END AS event_time
    FROM fld
)
SELECT partition, "offset", user_id, app_session_id, event_id, event_type, event_time, event
FROM api WHERE value IS NOT NULL AND app_session_id IS NOT NULL AND event_type IS NOT NULL AND event_time IS NOT NULL
