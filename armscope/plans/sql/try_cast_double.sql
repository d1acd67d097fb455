SELECT event_id, client_id, depth FROM parsed WHERE event_name = 'scroll'
