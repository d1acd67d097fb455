SELECT event_id, client_id, j_arm AS arm
FROM ev WHERE event_name = 'ab_experiment_init' AND j_arm IS NOT NULL
