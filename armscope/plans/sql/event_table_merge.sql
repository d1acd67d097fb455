SELECT * FROM web_events
QUALIFY row_number() OVER (
    PARTITION BY event_id, client_id, event_name, event_data
    ORDER BY ingestion_timestamp NULLS LAST, client_timestamp NULLS LAST, session_id NULLS LAST,
        session_traffic_quality NULLS LAST, device NULLS LAST, page_url NULLS LAST, user_agent NULLS LAST) = 1
