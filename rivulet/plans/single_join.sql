-- Ids with one gender and one age row at most 30 s apart.
WITH g AS (SELECT id, count(*) AS n, arg_min(gender, ts) AS gender, min(ts) AS t FROM gender_feed GROUP BY id),
a AS (SELECT id, count(*) AS n, arg_min(age, ts) AS age, min(ts) AS t FROM age_feed GROUP BY id),
j AS (
    SELECT coalesce(g.id, a.id) AS id, coalesce(g.n, 0) AS gn, coalesce(a.n, 0) AS an, g.gender, a.age,
           coalesce(g.n = 1 AND a.n = 1 AND abs(epoch_us(g.t) - epoch_us(a.t)) <= 30000000, false) AS ok
    FROM g FULL OUTER JOIN a ON g.id IS NOT DISTINCT FROM a.id
)
SELECT id, gender, age FROM j WHERE ok
