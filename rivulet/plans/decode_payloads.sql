-- Every distinct log record with its payload decoded.
SELECT DISTINCT ON (topic, partition, "offset") topic, partition, "offset",
       CASE WHEN value IS NOT NULL THEN coalesce(try(decode(value)), decode(from_hex(replace(regexp_replace(regexp_replace(
               hex(value), '(..)', '\1 ', 'g'), '([C-D][0-9A-F]) ([0-7][0-9A-F]|[C-F][0-9A-F])', 'EF BF BD \2', 'g'), ' ', '')))) END AS str
FROM message_log
