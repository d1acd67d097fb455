SELECT event_id, client_id, arm, depth FROM valid WHERE event_name = 'scroll' AND depth >= 50
