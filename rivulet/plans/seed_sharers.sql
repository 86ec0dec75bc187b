-- Ten users, each adding most followers to those whom the earlier ones reach.
WITH RECURSIVE lists AS (
    SELECT user_name, list(DISTINCT follower) AS names FROM follower_edges WHERE follower IS NOT NULL GROUP BY user_name
),
picks AS (
    SELECT 0 AS rank, NULL::VARCHAR AS user_name, 0::BIGINT AS followers, 0::BIGINT AS new_followers, []::VARCHAR[] AS reached
    UNION ALL
    (SELECT p.rank + 1, l.user_name, len(names), len(list_filter(names, lambda x: NOT list_contains(reached, x))) AS gain,
            list_distinct(list_concat(reached, names))
     FROM picks p, lists l
     WHERE p.rank < 10 AND NOT list_has_all(reached, names)
     ORDER BY gain DESC, l.user_name LIMIT 1)
)
SELECT rank, user_name, followers, new_followers, CAST(len(reached) AS BIGINT) AS reach FROM picks WHERE rank > 0
