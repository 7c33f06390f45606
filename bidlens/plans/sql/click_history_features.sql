-- Wins and clicks that the device, site and campaign of each auction had before its win.
WITH wins AS (SELECT auction_id, timestamp AS time, hash_ifa, app_site_name, mediaplan_id FROM tracking_log WHERE event_type = 'win' AND auction_id IS NOT NULL),
asked AS (SELECT w.* FROM wins w JOIN auctions USING (auction_id)),
first_clicks AS (
    SELECT auction_id, min(timestamp) AS clicked FROM tracking_log
    WHERE event_type = 'click' AND auction_id IS NOT NULL AND timestamp IS NOT NULL GROUP BY auction_id
),
history AS (
    SELECT keyed.kind, keyed.value, auction_id, min(time) AS won, any_value(clicked) AS clicked
    FROM (SELECT auction_id, time, unnest([{'kind': 'device', 'value': hash_ifa}, {'kind': 'site', 'value': app_site_name},
                                           {'kind': 'campaign', 'value': mediaplan_id}]) AS keyed
          FROM wins WHERE time IS NOT NULL)
    LEFT JOIN first_clicks USING (auction_id)
    WHERE keyed.value IS NOT NULL
    GROUP BY ALL
),
counted AS (
    SELECT a.auction_id, h.kind, count(*) AS wins, count(*) FILTER (WHERE h.clicked < a.time) AS clicks
    FROM asked a JOIN history h
      ON h.won < a.time AND h.value = CASE h.kind WHEN 'device' THEN a.hash_ifa WHEN 'site' THEN a.app_site_name ELSE a.mediaplan_id END
    GROUP BY ALL
)
SELECT a.auction_id,
       CASE WHEN a.time IS NOT NULL AND a.hash_ifa IS NOT NULL THEN coalesce(d.wins, 0) END AS device_wins,
       CASE WHEN a.time IS NOT NULL AND a.hash_ifa IS NOT NULL THEN coalesce(d.clicks, 0) END AS device_clicks,
       CASE WHEN a.time IS NOT NULL AND a.app_site_name IS NOT NULL THEN coalesce(s.wins, 0) END AS site_wins,
       CASE WHEN a.time IS NOT NULL AND a.app_site_name IS NOT NULL THEN coalesce(s.clicks, 0) END AS site_clicks,
       CASE WHEN a.time IS NOT NULL AND a.mediaplan_id IS NOT NULL THEN coalesce(c.wins, 0) END AS campaign_wins,
       CASE WHEN a.time IS NOT NULL AND a.mediaplan_id IS NOT NULL THEN coalesce(c.clicks, 0) END AS campaign_clicks
FROM asked a
LEFT JOIN counted d ON d.auction_id = a.auction_id AND d.kind = 'device'
LEFT JOIN counted s ON s.auction_id = a.auction_id AND s.kind = 'site'
LEFT JOIN counted c ON c.auction_id = a.auction_id AND c.kind = 'campaign'
