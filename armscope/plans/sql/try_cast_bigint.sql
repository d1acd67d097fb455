SELECT event_id, client_id, order_num AS order_id FROM parsed WHERE event_name = 'checkout_completed'
