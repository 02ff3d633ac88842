SELECT event_id, listing_id, CAST(floor(date_diff('microsecond', event_time, received_at) / 1000000) AS BIGINT) AS lateness_seconds FROM (SELECT DISTINCT * FROM listing_feed)
WHERE date_diff('microsecond', event_time, received_at) > 86400000000
