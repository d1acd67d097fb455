SELECT order_id, COUNT(*)::BIGINT AS line_rows, CAST(SUM(value) AS DECIMAL(28, 2)) AS order_value
FROM order_line_items GROUP BY order_id
