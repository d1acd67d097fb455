, arm_clients AS (
    SELECT COALESCE(SUM(CASE WHEN arm = 'a' THEN 1 END), 0)::BIGINT AS control_clients,
           COALESCE(SUM(CASE WHEN arm = 'b' THEN 1 END), 0)::BIGINT AS variant_clients
    FROM assigned
),
fit AS (
    SELECT *, control_clients::DOUBLE AS o1, variant_clients::DOUBLE AS o2,
           (control_clients::DOUBLE + variant_clients::DOUBLE) * 0.5::DOUBLE AS e1,
           (control_clients::DOUBLE + variant_clients::DOUBLE) * 0.5::DOUBLE AS e2
    FROM arm_clients
),
scored AS (
    SELECT *, CASE WHEN o1 + o2 > 0 THEN (o1 - e1) * (o1 - e1) / e1 + (o2 - e2) * (o2 - e2) / e2 END AS chi
    FROM fit
),
halved AS (
    SELECT *, abs(sqrt(chi)) / sqrt(2.0::DOUBLE) AS x FROM scored
),
tailed AS (
    SELECT *, 1.0::DOUBLE / (1.0::DOUBLE + 0.5::DOUBLE * x) AS t FROM halved
),
-- Upper tail of chi-square with one degree of freedom: erfc(sqrt(chi / 2)).
probed AS (
    SELECT *, t * exp(-x * x + (-1.26551223 + t * (1.00002368 + t * (0.37409196 + t * (0.09678418
              + t * (-0.18628806 + t * (0.27886807 + t * (-1.13520398 + t * (1.48851587
              + t * (-0.82215223 + t * 0.17087277)))))))))) AS pv
    FROM tailed
)
SELECT 'a' AS control_arm, 'b' AS variant_arm, control_clients, variant_clients,
       50.0::DOUBLE AS expected_control_pct,
       CASE WHEN control_clients + variant_clients > 0
            THEN ((20000 * control_clients + (control_clients + variant_clients))
                  // (2 * (control_clients + variant_clients)))::DOUBLE / 100 END AS control_pct,
       round(chi * 10000.0::DOUBLE, 0) / 10000.0 AS chi_square,
       round(pv * 1000000.0::DOUBLE, 0) / 1000000.0 AS p_value,
       pv < 0.001 AS mismatch
FROM probed
