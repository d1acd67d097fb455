SELECT event_id, client_id, session_id, ingestion_timestamp, client_timestamp, event_name, event_data,
       session_traffic_quality, device, page_url, user_agent,
       CASE WHEN json_valid(event_data) THEN json_type(event_data) = 'OBJECT' ELSE false END AS payload_valid
FROM web_events
