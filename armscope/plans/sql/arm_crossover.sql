, arms_seen AS (
    SELECT client_id, COUNT(DISTINCT j_arm) AS n_arms
    FROM ev WHERE event_name = 'ab_experiment_init' AND client_id IS NOT NULL
    GROUP BY client_id
),
crossing AS (
    SELECT a.arm, COUNT(*)::BIGINT AS n, COUNT(*) FILTER (WHERE s.n_arms > 1)::BIGINT AS crossed
    FROM assigned a JOIN arms_seen s ON a.client_id = s.client_id
    GROUP BY a.arm
)
SELECT arm, n AS exposed_clients, crossed AS crossed_clients,
       ((20000 * crossed + n) // (2 * n))::DOUBLE / 100 AS crossed_pct
FROM crossing
