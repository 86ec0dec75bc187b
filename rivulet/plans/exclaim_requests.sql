-- Exclaim requests answered by one and by two chained suffix stages.
WITH req AS (SELECT DISTINCT ON (request_id) request_id, args FROM lookup_requests WHERE function = 'exclaim')
SELECT request_id, args || '!' AS reply, args || '!!!!!!' AS chained FROM req
