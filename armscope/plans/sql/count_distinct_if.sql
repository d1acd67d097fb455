SELECT arm,
       COUNT(DISTINCT CASE WHEN event_name = 'scroll' THEN client_id END)::BIGINT AS scrollers,
       COUNT(DISTINCT CASE WHEN event_name = 'checkout_completed' THEN client_id END)::BIGINT AS buyers
FROM valid GROUP BY arm
