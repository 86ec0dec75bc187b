-- Distinct followers of the sharers of each requested item.
WITH req AS (SELECT DISTINCT ON (request_id) request_id, args FROM lookup_requests WHERE function = 'reach'), sh AS (SELECT DISTINCT ON (share_id) * FROM item_shares), fe AS (SELECT DISTINCT * FROM follower_edges)
SELECT r.request_id, r.args AS item_url,
       CAST((SELECT count(DISTINCT fe.follower) FROM sh JOIN fe ON fe.user_name = sh.sharer
             WHERE sh.item_url = r.args AND sh.sharer IS NOT NULL AND fe.follower IS NOT NULL) AS BIGINT) AS reach
FROM req r
