-- Shared definitions for the reference SQL of the catalog (DuckDB dialect).
-- Views: web_events, order_line_items, arm_labels.
WITH
ev AS (
    SELECT *,
           CASE WHEN json_valid(event_data) THEN json_extract_string(event_data, '$.experiment_var') END AS j_arm,
           CASE WHEN json_valid(event_data) THEN json_extract_string(event_data, '$.order_id') END AS j_order,
           CASE WHEN json_valid(event_data) THEN json_extract_string(event_data, '$.scroll_depth_pct') END AS j_depth
    FROM web_events
),
parsed AS (
    SELECT *,
           CASE WHEN regexp_full_match(j_depth, '\s*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\s*')
                THEN TRY_CAST(trim(j_depth) AS DOUBLE) END AS depth,
           CASE WHEN regexp_full_match(j_order, '\s*[+-]?[0-9]+(\.0*)?\s*')
                     THEN TRY_CAST(regexp_extract(j_order, '[+-]?[0-9]+') AS BIGINT)
                WHEN regexp_full_match(j_order, '\s*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)[eE][+-]?[0-9]+\s*')
                     AND TRY_CAST(trim(j_order) AS DECIMAL(38, 18)) = floor(TRY_CAST(trim(j_order) AS DECIMAL(38, 18)))
                     THEN TRY_CAST(TRY_CAST(trim(j_order) AS DECIMAL(38, 18)) AS BIGINT)
           END AS order_num
    FROM ev
),
ranked AS (
    SELECT event_id, client_id, ingestion_timestamp, j_arm AS arm,
           row_number() OVER (PARTITION BY client_id
                              ORDER BY ingestion_timestamp ASC NULLS LAST, j_arm ASC NULLS LAST,
                                       event_id ASC NULLS LAST) AS rn
    FROM ev
    WHERE event_name = 'ab_experiment_init' AND client_id IS NOT NULL
),
assigned AS (
    SELECT client_id, arm FROM ranked WHERE rn = 1 AND arm IS NOT NULL
),
valid AS (
    SELECT p.*, a.arm
    FROM parsed p JOIN assigned a ON p.client_id = a.client_id
    WHERE p.session_traffic_quality = 'valid'
)
