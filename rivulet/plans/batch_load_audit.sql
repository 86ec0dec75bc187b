-- Distinct payloads of every api-ingest batch, and how many are in the sink.
WITH rec AS (
    SELECT DISTINCT ON (partition, "offset") topic, partition, "offset", "timestamp", key, value,
           CASE WHEN value IS NOT NULL THEN coalesce(try(decode(value)), decode(from_hex(replace(regexp_replace(regexp_replace(
               hex(value), '(..)', '\1 ', 'g'), '([C-D][0-9A-F]) ([0-7][0-9A-F]|[C-F][0-9A-F])', 'EF BF BD \2', 'g'), ' ', '')))) END AS s
    FROM message_log
    WHERE topic = 'app-events'
),
last AS (
    SELECT txid, partition, arg_max(start_offset, attempt) AS s, arg_max(next_offset, attempt) AS n
    FROM batch_ranges WHERE consumer = 'api-ingest' GROUP BY ALL
),
held AS (
    SELECT DISTINCT l.txid, r.s AS payload FROM last l JOIN rec r
      ON r.partition = l.partition AND r."offset" >= l.s AND r."offset" < l.n AND r.value IS NOT NULL
)
SELECT t.txid, count(h.payload) AS payloads,
       count(h.payload) FILTER (WHERE h.payload IN (SELECT event_object FROM ingested_events)) AS loaded,
       count(h.payload) FILTER (WHERE h.payload NOT IN (SELECT event_object FROM ingested_events)) AS missing
FROM (SELECT DISTINCT txid FROM last) t LEFT JOIN held h ON h.txid = t.txid GROUP BY t.txid
