SELECT event_id, client_id, ingestion_timestamp, arm, rn::INTEGER AS rn FROM ranked
