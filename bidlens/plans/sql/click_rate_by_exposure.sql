-- Click rate of the first, second, ... time a device is shown a campaign.
WITH shown AS (
    SELECT hash_ifa, mediaplan_id, auction_id, min(timestamp) AS time
    FROM tracking_log
    WHERE event_type = 'impression' AND auction_id IS NOT NULL AND hash_ifa IS NOT NULL AND timestamp IS NOT NULL
    GROUP BY ALL
),
numbered AS (
    SELECT auction_id, row_number() OVER (PARTITION BY hash_ifa, mediaplan_id ORDER BY time, auction_id) AS exposure
    FROM shown
),
clicked AS (SELECT DISTINCT auction_id FROM tracking_log WHERE event_type = 'click')
SELECT exposure, count(*) AS auctions, count(c.auction_id) AS clicks, count(c.auction_id) / count(*) AS click_rate
FROM numbered LEFT JOIN clicked c USING (auction_id)
GROUP BY exposure
