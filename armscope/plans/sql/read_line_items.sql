SELECT order_id, value FROM order_line_items
