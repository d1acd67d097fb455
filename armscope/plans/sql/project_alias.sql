SELECT event_id, client_id, ingestion_timestamp, event_data, j_arm AS experiment_var
FROM ev WHERE event_name = 'ab_experiment_init'
