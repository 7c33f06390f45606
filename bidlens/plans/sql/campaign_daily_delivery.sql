WITH keyed AS (SELECT * FROM tracking_log WHERE auction_id IS NOT NULL AND "timestamp" IS NOT NULL),
base AS (SELECT * EXCLUDE (date), strftime("timestamp", '%Y-%m-%d') AS date FROM keyed),
c AS (
  SELECT mediaplan_id, date,
         count(DISTINCT auction_id) FILTER (WHERE event_type = 'win') AS wins,
         count(DISTINCT auction_id) FILTER (WHERE event_type = 'impression') AS impressions,
         count(DISTINCT auction_id) FILTER (WHERE event_type = 'click') AS clicks
  FROM base WHERE event_type IN ('win', 'impression', 'click') GROUP BY mediaplan_id, date),
s AS (
  SELECT mediaplan_id, date, sum(win_price) AS spend
  FROM (SELECT * EXCLUDE (date), strftime("timestamp", '%Y-%m-%d') AS date
        FROM (SELECT DISTINCT * FROM keyed WHERE event_type = 'win')) GROUP BY mediaplan_id, date)
SELECT c.mediaplan_id, c.date, wins, impressions, clicks, coalesce(spend, 0.0) AS spend
FROM c LEFT JOIN s ON c.mediaplan_id IS NOT DISTINCT FROM s.mediaplan_id AND c.date = s.date
