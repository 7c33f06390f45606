SELECT date_trunc('hour', "timestamp") AS window_start,
       count(*) FILTER (WHERE event_type = 'win') AS wins,
       count(*) FILTER (WHERE event_type = 'click') AS clicks
FROM tracking_log WHERE "timestamp" IS NOT NULL AND event_type IN ('win', 'click')
GROUP BY 1
