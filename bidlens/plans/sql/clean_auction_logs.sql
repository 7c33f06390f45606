SELECT auction_id, click, app_or_site, creative_size, creative_type, mediaplan_id, "timestamp",
       schedule_start, schedule_end, latitude, longitude, device_language, connection_type, os,
       os_version, site_or_app_categories, exchange, bidder_name, device_type, device_make,
       has_gps, has_ifa, win_price, win_price_loc
FROM auctions
