SELECT creative_type AS value, count(*) AS "rows" FROM tracking_log
WHERE event_type = 'click' AND creative_type IS NOT NULL
GROUP BY creative_type ORDER BY "rows" DESC, value
