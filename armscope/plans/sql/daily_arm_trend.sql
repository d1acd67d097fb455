, first_exp AS (
    SELECT client_id, arm, ingestion_timestamp::DATE AS event_date
    FROM ranked WHERE rn = 1 AND arm IS NOT NULL
),
arrivals AS (
    SELECT arm, event_date, COUNT(*)::BIGINT AS new_clients FROM first_exp GROUP BY arm, event_date
),
client_days AS (
    SELECT client_id, arm, ingestion_timestamp::DATE AS event_date,
           MAX(CASE WHEN event_name = 'checkout_completed' THEN 1 ELSE 0 END) AS converted
    FROM valid GROUP BY client_id, arm, ingestion_timestamp::DATE
),
active AS (
    SELECT arm, event_date, COUNT(*)::BIGINT AS active_users, SUM(converted)::BIGINT AS converters
    FROM client_days GROUP BY arm, event_date
),
days AS (
    SELECT arm, event_date FROM arrivals UNION SELECT arm, event_date FROM active
)
SELECT d.arm, d.event_date,
       COALESCE(r.new_clients, 0)::BIGINT AS new_clients,
       COALESCE(a.active_users, 0)::BIGINT AS active_users,
       COALESCE(a.converters, 0)::BIGINT AS converters,
       CASE WHEN a.active_users > 0
            THEN ((20000 * a.converters + a.active_users) // (2 * a.active_users))::DOUBLE / 100 END
           AS conversion_pct
FROM days d
LEFT JOIN arrivals r ON d.arm = r.arm AND d.event_date IS NOT DISTINCT FROM r.event_date
LEFT JOIN active a ON d.arm = a.arm AND d.event_date IS NOT DISTINCT FROM a.event_date
ORDER BY d.arm NULLS LAST, d.event_date NULLS LAST
