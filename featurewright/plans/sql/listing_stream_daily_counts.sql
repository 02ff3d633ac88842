SELECT CAST(event_time AS DATE) AS event_date, action, CAST(count(*) AS BIGINT) AS events FROM (SELECT DISTINCT * FROM listing_feed) GROUP BY 1, 2
