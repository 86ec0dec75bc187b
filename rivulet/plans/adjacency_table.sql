-- Item-to-sharers and user-to-followers keyed lists.
WITH adj AS (
    SELECT 'item' AS kind, item_url AS src, list_sort(list(DISTINCT sharer)) AS dsts FROM item_shares
    WHERE sharer IS NOT NULL GROUP BY item_url
    UNION ALL
    SELECT 'user' AS kind, user_name AS src, list_sort(list(DISTINCT follower)) AS dsts FROM follower_edges
    WHERE follower IS NOT NULL GROUP BY user_name
)
SELECT kind, src, dsts FROM adj
