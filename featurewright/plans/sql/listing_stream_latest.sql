SELECT listing_id, event_id, action, event_time, received_at FROM (SELECT DISTINCT * FROM listing_feed)
QUALIFY row_number() OVER (PARTITION BY listing_id ORDER BY event_time DESC, event_id DESC) = 1
