SELECT event_type, count(*) AS "rows" FROM tracking_log
WHERE event_media_type IS NULL AND event_type IS DISTINCT FROM 'click'
GROUP BY event_type
