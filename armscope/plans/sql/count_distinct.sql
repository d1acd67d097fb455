SELECT arm, COUNT(DISTINCT client_id)::BIGINT AS clients, COUNT(DISTINCT session_id)::BIGINT AS sessions
FROM valid GROUP BY arm
