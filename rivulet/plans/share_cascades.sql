-- Every share with the latest earlier share by someone its sharer follows, and the start of its chain.
WITH RECURSIVE shares AS (SELECT DISTINCT share_id, item_url, sharer, shared_at FROM item_shares),
follows AS (SELECT DISTINCT user_name, follower FROM follower_edges WHERE follower IS NOT NULL),
linked AS (
    SELECT s.share_id, any_value(s.item_url) AS item_url, arg_max(e.share_id, (e.shared_at, e.share_id)) AS source_id
    FROM shares s
    LEFT JOIN (SELECT e.*, f.follower FROM shares e JOIN follows f ON f.user_name = e.sharer) e
      ON e.item_url = s.item_url AND e.follower = s.sharer AND e.sharer <> s.sharer AND e.shared_at < s.shared_at
    GROUP BY s.share_id
),
chains AS (
    SELECT share_id, item_url, source_id, share_id AS root_id, 0 AS depth FROM linked WHERE source_id IS NULL
    UNION ALL
    SELECT l.share_id, l.item_url, l.source_id, c.root_id, c.depth + 1 FROM linked l JOIN chains c ON l.source_id = c.share_id
)
SELECT share_id, item_url, source_id, root_id, depth FROM chains
