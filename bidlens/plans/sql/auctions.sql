-- Auctions with exactly one 'win' row, carrying the win row and the click count.
SELECT t.auction_id, k.click, t.event_app_or_site AS app_or_site,
       t.event_creative_size AS creative_size, t.creative_type, t.mediaplan_id, t."timestamp",
       t.schedule_start, t.schedule_end, t.latitude, t.longitude,
       coalesce(t.device_language, 'unknown') AS device_language,
       coalesce(t.connection_type, 'unknown') AS connection_type, t.os, t.os_version,
       t.site_or_app_categories, t.exchange, t.bidder_name, t.device_type, t.device_make,
       t.has_gps, t.has_ifa, t.win_price, t.win_price_loc, t.app_site_name
FROM tracking_log t
JOIN (SELECT auction_id,
             count(*) FILTER (WHERE event_type = 'win') AS wins,
             count(*) FILTER (WHERE event_type = 'click') AS click
      FROM tracking_log
      WHERE auction_id IS NOT NULL AND event_type IN ('win', 'click')
      GROUP BY auction_id
      HAVING count(*) FILTER (WHERE event_type = 'win') = 1) k
  ON t.auction_id = k.auction_id
WHERE t.event_type = 'win'
