SELECT client_id, session_id, arm, MAX(depth) AS max_depth
FROM valid WHERE event_name = 'scroll' GROUP BY client_id, session_id, arm
