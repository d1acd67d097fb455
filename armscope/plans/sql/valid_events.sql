SELECT event_id, client_id, session_id, ingestion_timestamp, event_name, event_data, device, arm FROM valid
