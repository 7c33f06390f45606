SELECT auction_id, CAST(coalesce(app_or_site = 'app', false) AS INTEGER) AS app_or_site,
       CAST(coalesce(has_gps, false) AS INTEGER) AS has_gps, CAST(coalesce(has_ifa, false) AS INTEGER) AS has_ifa
FROM auctions
