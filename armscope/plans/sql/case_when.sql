SELECT event_id, client_id, arm, event_name,
       CASE event_name
           WHEN 'page_viewed' THEN 'page_viewed'
           WHEN 'size_changed' THEN 'size_changed'
           WHEN 'product_added_to_cart' THEN 'atc'
           WHEN 'checkout_initiated' THEN 'checkout_initiated'
           WHEN 'checkout_completed' THEN 'completed'
       END AS step
FROM valid
