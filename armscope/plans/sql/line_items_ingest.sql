SELECT order_id, line_number, sku, quantity, unit_price, value, currency, created_at FROM order_line_items
