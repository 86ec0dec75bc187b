-- Users first seen on each day that had a record so many days later.
WITH days AS (
    SELECT DISTINCT decode(key) AS u, CAST("timestamp" AS DATE) AS day FROM message_log
    WHERE topic = 'app-events' AND key IS NOT NULL
),
firsts AS (SELECT u, min(day) AS first_day FROM days GROUP BY u)
SELECT first_day, CAST(day - first_day AS INTEGER) AS days_later, count(*) AS users
FROM days JOIN firsts USING (u) GROUP BY ALL
