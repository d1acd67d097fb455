SELECT arm, event_name, COUNT(*)::BIGINT AS event_rows, COUNT(DISTINCT client_id)::BIGINT AS clients
FROM valid GROUP BY arm, event_name
