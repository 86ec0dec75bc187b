-- App events from each partition's first offset logged on 5 March 2026 or later.
WITH starts AS (
    SELECT partition, min("offset") AS first_offset FROM message_log
    WHERE topic = 'app-events' AND "timestamp" >= TIMESTAMP '2026-03-05' GROUP BY partition
)
SELECT DISTINCT ON (m.partition, m."offset") m.key, m.value, m.topic, m.partition, m."offset", m."timestamp"
FROM message_log m JOIN starts s ON s.partition = m.partition AND m."offset" >= s.first_offset
WHERE m.topic = 'app-events'
