, clients AS (
    SELECT r.client_id, r.arm, r.ingestion_timestamp AS exposed_at,
           min(v.ingestion_timestamp) FILTER (WHERE v.event_name = 'checkout_completed'
                                              AND v.ingestion_timestamp >= r.ingestion_timestamp) AS bought_at
    FROM ranked r JOIN valid v ON v.client_id = r.client_id
    WHERE r.rn = 1 AND r.ingestion_timestamp IS NOT NULL
    GROUP BY r.client_id, r.arm, r.ingestion_timestamp
), durations AS (
    SELECT arm, bought_at IS NOT NULL AS bought,
           CAST(floor(epoch(coalesce(bought_at, (SELECT max(ingestion_timestamp) FROM web_events)) - exposed_at) / 60) AS BIGINT) AS minutes
    FROM clients
), steps AS (
    SELECT arm, minutes, count(*) AS buyers,
           (SELECT count(*) FROM durations r WHERE r.arm = d.arm AND r.minutes >= d.minutes) AS at_risk
    FROM durations d WHERE bought GROUP BY arm, minutes
)
SELECT arm, minutes, at_risk, buyers,
       100 * (1 - product(1 - buyers / at_risk) OVER so_far) AS bought_pct,
       CASE WHEN buyers < at_risk
            THEN 100 * product(1 - buyers / at_risk) OVER so_far
                 * sqrt(sum(buyers / (at_risk * nullif(at_risk - buyers, 0))) OVER so_far) END AS standard_error
FROM steps WINDOW so_far AS (PARTITION BY arm ORDER BY minutes)
