-- Sharers and reach of every shared item.
WITH sh AS (SELECT DISTINCT ON (share_id) * FROM item_shares), fe AS (SELECT DISTINCT * FROM follower_edges),
items AS (SELECT DISTINCT item_url FROM item_shares)
SELECT i.item_url,
       CAST((SELECT count(DISTINCT sharer) FROM sh WHERE sh.item_url = i.item_url) AS BIGINT) AS sharers,
       CAST((SELECT count(DISTINCT fe.follower) FROM sh JOIN fe ON fe.user_name = sh.sharer
             WHERE sh.item_url = i.item_url AND fe.follower IS NOT NULL) AS BIGINT) AS reach
FROM items i
