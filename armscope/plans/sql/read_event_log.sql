SELECT client_id, ingestion_timestamp, event_name, event_data, session_traffic_quality, device FROM web_events
