SELECT e.event_id, e.client_id, e.event_name, e.session_traffic_quality, a.arm
FROM web_events e JOIN assigned a ON e.client_id = a.client_id
