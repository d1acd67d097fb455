, by_client_time AS (
    SELECT client_id, j_arm AS arm,
           row_number() OVER (PARTITION BY client_id
                              ORDER BY client_timestamp ASC NULLS LAST, j_arm ASC NULLS LAST,
                                       event_id ASC NULLS LAST) AS rn
    FROM ev
    WHERE event_name = 'ab_experiment_init' AND client_id IS NOT NULL
),
client_rows AS (
    SELECT client_id, COUNT(*)::BIGINT AS n_rows,
           COUNT(*) FILTER (WHERE ingestion_timestamp >= client_timestamp + INTERVAL 1 HOUR)::BIGINT AS late_rows
    FROM web_events WHERE session_traffic_quality = 'valid' GROUP BY client_id
),
per_client AS (
    SELECT a.client_id, a.arm, c.arm IS DISTINCT FROM a.arm AS reordered,
           COALESCE(r.n_rows, 0) AS n_rows, COALESCE(r.late_rows, 0) AS late_rows
    FROM assigned a
    JOIN by_client_time c ON c.client_id = a.client_id AND c.rn = 1
    LEFT JOIN client_rows r ON r.client_id = a.client_id
),
arm_counts AS (
    SELECT arm, COUNT(*)::BIGINT AS assigned_clients, SUM(n_rows)::BIGINT AS valid_events,
           SUM(late_rows)::BIGINT AS late_events,
           COUNT(*) FILTER (WHERE reordered)::BIGINT AS reordered_clients
    FROM per_client GROUP BY arm
)
SELECT arm, assigned_clients, valid_events, late_events,
       CASE WHEN valid_events > 0
            THEN ((20000 * late_events + valid_events) // (2 * valid_events))::DOUBLE / 100 END AS late_pct,
       reordered_clients,
       ((20000 * reordered_clients + assigned_clients) // (2 * assigned_clients))::DOUBLE / 100 AS reordered_pct
FROM arm_counts
ORDER BY arm NULLS LAST
