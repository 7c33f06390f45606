WITH w AS (
  SELECT auction_id, max("timestamp") AS win_ts FROM tracking_log
  WHERE event_type = 'win' AND auction_id IS NOT NULL GROUP BY auction_id HAVING count(*) = 1),
d AS (
  SELECT epoch_us(c."timestamp") - epoch_us(w.win_ts) AS us
  FROM tracking_log c JOIN w ON c.auction_id = w.auction_id
  WHERE c.event_type = 'click' AND c."timestamp" IS NOT NULL AND w.win_ts IS NOT NULL)
SELECT CASE WHEN us < 0 THEN 'before_win' WHEN us < 60000000 THEN '0-1m'
            WHEN us < 3600000000 THEN '1m-1h' WHEN us < 86400000000 THEN '1h-1d' ELSE '1d+' END AS bucket,
       count(*) AS clicks
FROM d GROUP BY 1
