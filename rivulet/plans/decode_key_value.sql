-- Key and payload of each distinct record as a one-entry map.
WITH r AS (
    SELECT DISTINCT ON (topic, partition, "offset") topic, partition, "offset",
           CASE WHEN key IS NOT NULL THEN coalesce(try(decode(key)), decode(from_hex(replace(regexp_replace(regexp_replace(
               hex(key), '(..)', '\1 ', 'g'), '([C-D][0-9A-F]) ([0-7][0-9A-F]|[C-F][0-9A-F])', 'EF BF BD \2', 'g'), ' ', '')))) END AS key_str,
           coalesce(try(decode(value)), decode(from_hex(replace(regexp_replace(regexp_replace(
               hex(value), '(..)', '\1 ', 'g'), '([C-D][0-9A-F]) ([0-7][0-9A-F]|[C-F][0-9A-F])', 'EF BF BD \2', 'g'), ' ', '')))) AS str
    FROM message_log WHERE value IS NOT NULL
)
SELECT topic, partition, "offset", key_str, str,
       CASE WHEN key_str IS NOT NULL THEN MAP([key_str], [str]) END AS kv
FROM r
