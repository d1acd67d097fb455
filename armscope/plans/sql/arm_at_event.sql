, once AS (
    SELECT client_id, event_id, event_name, arm, min(ingestion_timestamp) AS event_time
    FROM valid GROUP BY client_id, event_id, event_name, arm
), shown AS (
    SELECT client_id, event_id, j_arm AS shown_arm, min(ingestion_timestamp) AS shown_at
    FROM ev WHERE event_name = 'ab_experiment_init' AND j_arm IS NOT NULL
    GROUP BY client_id, event_id, j_arm
), candidates AS (
    SELECT o.*, s.shown_arm, s.shown_at,
           row_number() OVER (PARTITION BY o.client_id, o.event_id, o.event_name
                              ORDER BY s.shown_at DESC NULLS LAST, s.shown_arm) AS place
    FROM once o LEFT JOIN shown s ON s.client_id = o.client_id AND s.shown_at <= o.event_time
)
SELECT client_id, event_id, event_name, event_time, arm, shown_arm, shown_at FROM candidates WHERE place = 1
