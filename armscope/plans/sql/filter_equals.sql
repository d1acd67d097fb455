SELECT event_id, client_id, ingestion_timestamp, event_data
FROM web_events WHERE event_name = 'ab_experiment_init' AND session_traffic_quality = 'valid'
