SELECT arm, COUNT(*)::BIGINT AS checkout_rows, COUNT(order_num)::BIGINT AS with_order_id
FROM valid WHERE event_name = 'checkout_completed' GROUP BY arm
