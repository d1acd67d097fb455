, dev AS (
    SELECT arm, device,
           COUNT(DISTINCT client_id)::BIGINT AS n,
           COUNT(DISTINCT CASE WHEN event_name = 'size_changed' THEN client_id END)::BIGINT AS sc,
           COUNT(DISTINCT CASE WHEN event_name = 'checkout_completed' THEN client_id END)::BIGINT AS co
    FROM valid GROUP BY arm, device
)
SELECT arm, device, n AS total_users, sc AS size_selectors,
       ((20000 * sc + n) // (2 * n))::DOUBLE / 100 AS size_selector_pct,
       ((20000 * co + n) // (2 * n))::DOUBLE / 100 AS conversion_pct
FROM dev
ORDER BY device NULLS LAST, arm NULLS LAST
