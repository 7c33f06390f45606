WITH r AS (
  SELECT c, v, CAST(row_number() OVER (PARTITION BY c ORDER BY n DESC, v) - 1 AS INTEGER) AS idx,
         count(*) OVER (PARTITION BY c) AS levels
  FROM (SELECT c, v, count(*) AS n FROM (
          SELECT unnest(['exchange','app_or_site','device_type','connection_type','creative_size','os']) AS c,
                 unnest([exchange, app_or_site, device_type, connection_type, creative_size, os]) AS v
          FROM auctions) WHERE v IS NOT NULL GROUP BY c, v)),
l AS (SELECT c, max(levels) AS levels FROM r GROUP BY c)
SELECT a.auction_id,
  coalesce((SELECT idx FROM r WHERE c = 'exchange' AND v = a.exchange), (SELECT CAST(levels AS INTEGER) FROM l WHERE c = 'exchange')) AS exchangeIndex,
  coalesce((SELECT idx FROM r WHERE c = 'app_or_site' AND v = a.app_or_site), (SELECT CAST(levels AS INTEGER) FROM l WHERE c = 'app_or_site')) AS app_or_siteIndex,
  coalesce((SELECT idx FROM r WHERE c = 'device_type' AND v = a.device_type), (SELECT CAST(levels AS INTEGER) FROM l WHERE c = 'device_type')) AS device_typeIndex,
  coalesce((SELECT idx FROM r WHERE c = 'connection_type' AND v = a.connection_type), (SELECT CAST(levels AS INTEGER) FROM l WHERE c = 'connection_type')) AS connection_typeIndex,
  coalesce((SELECT idx FROM r WHERE c = 'creative_size' AND v = a.creative_size), (SELECT CAST(levels AS INTEGER) FROM l WHERE c = 'creative_size')) AS creative_sizeIndex,
  coalesce((SELECT idx FROM r WHERE c = 'os' AND v = a.os), (SELECT CAST(levels AS INTEGER) FROM l WHERE c = 'os')) AS osIndex
FROM auctions a
