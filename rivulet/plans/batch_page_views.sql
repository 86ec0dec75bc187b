-- Page views per user within each view-counter batch.
WITH rec AS (
    SELECT DISTINCT ON (partition, "offset") topic, partition, "offset", "timestamp", key, value,
           CASE WHEN value IS NOT NULL THEN coalesce(try(decode(value)), decode(from_hex(replace(regexp_replace(regexp_replace(
               hex(value), '(..)', '\1 ', 'g'), '([C-D][0-9A-F]) ([0-7][0-9A-F]|[C-F][0-9A-F])', 'EF BF BD \2', 'g'), ' ', '')))) END AS s
    FROM message_log
    WHERE topic = 'page-views'
),
obj AS (
    SELECT *, CASE WHEN json_valid(s) THEN json_type(s) = 'OBJECT' ELSE false END AS is_obj FROM rec
),
oj AS (
    SELECT *, CASE WHEN is_obj THEN s END AS js FROM obj
),
pv AS (
    SELECT partition, "offset", "timestamp",
           CASE WHEN is_obj THEN CASE WHEN json_type(js, '$.time') IN ('BIGINT', 'UBIGINT') THEN try_cast(json_extract_string(js, '$.time') AS INTEGER)
                WHEN json_type(js, '$.time') = 'DOUBLE' THEN try_cast(trunc(json_extract(js, '$.time')::DOUBLE) AS INTEGER)
                WHEN json_type(js, '$.time') = 'VARCHAR' AND regexp_full_match(json_extract_string(js, '$.time'), '[+-]?[0-9]+')
                     THEN try_cast(json_extract_string(js, '$.time') AS INTEGER) END END AS t,
           CASE WHEN is_obj THEN CASE WHEN json_type(js, '$.userid') IN ('BIGINT', 'UBIGINT') THEN try_cast(json_extract_string(js, '$.userid') AS INTEGER)
                WHEN json_type(js, '$.userid') = 'DOUBLE' THEN try_cast(trunc(json_extract(js, '$.userid')::DOUBLE) AS INTEGER)
                WHEN json_type(js, '$.userid') = 'VARCHAR' AND regexp_full_match(json_extract_string(js, '$.userid'), '[+-]?[0-9]+')
                     THEN try_cast(json_extract_string(js, '$.userid') AS INTEGER) END END AS uid,
           CASE WHEN is_obj THEN CASE WHEN json_type(js, '$.pagename') = 'VARCHAR' THEN json_extract_string(js, '$.pagename') END END AS pagename
    FROM oj
),
views AS (
    SELECT partition, "offset", "timestamp", CAST(t AS BIGINT) AS time,
           coalesce(CAST(uid AS VARCHAR), 'anonymous') AS userid, pagename
    FROM pv
    WHERE t IS NOT NULL AND pagename IS NOT NULL
),
last AS (
    SELECT txid, partition, arg_max(start_offset, attempt) AS s, arg_max(next_offset, attempt) AS n
    FROM batch_ranges WHERE consumer = 'view-counter' GROUP BY ALL
)
SELECT l.txid, v.userid, count(*) AS views
FROM views v JOIN last l ON v.partition = l.partition AND v."offset" >= l.s AND v."offset" < l.n
GROUP BY l.txid, v.userid
