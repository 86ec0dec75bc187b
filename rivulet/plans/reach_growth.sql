-- Followers that each item reached for the first time on each day, and all until then.
WITH reached AS (
    SELECT item_url, follower, min(greatest(CAST(shared_at AS DATE), CAST(followed_at AS DATE))) AS day
    FROM item_shares JOIN follower_edges ON user_name = sharer WHERE follower IS NOT NULL GROUP BY ALL
)
SELECT day, item_url, count(*) AS new_reach, CAST(sum(count(*)) OVER (PARTITION BY item_url ORDER BY day) AS BIGINT) AS reach
FROM reached GROUP BY day, item_url
