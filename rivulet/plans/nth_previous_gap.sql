-- Seconds since each user's 3rd most recent message, this one included.
WITH rec AS (
    SELECT DISTINCT ON (partition, "offset") partition, "offset", "timestamp", coalesce(try(decode(key)), decode(from_hex(replace(regexp_replace(regexp_replace(
               hex(key), '(..)', '\1 ', 'g'), '([C-D][0-9A-F]) ([0-7][0-9A-F]|[C-F][0-9A-F])', 'EF BF BD \2', 'g'), ' ', '')))) AS key_str
    FROM message_log WHERE topic = 'app-events' AND key IS NOT NULL
),
st AS (SELECT min("timestamp") AS s FROM rec),
l AS (SELECT *, lag("timestamp", 2) OVER (PARTITION BY key_str ORDER BY "timestamp", partition, "offset") AS p FROM rec)
SELECT key_str, partition, "offset", CAST(floor((epoch_us("timestamp") - epoch_us(coalesce(p, st.s))) / 1000000) AS BIGINT) AS gap_s
FROM l, st
