-- The dashboard's report table.
SELECT auction_id,
       CASE WHEN click >= 1 THEN 1 ELSE 0 END AS click,
       Country_name, ISO3 AS country_code,
       CAST(hour(date_trunc('second', _local)) AS INTEGER) AS Timestamp_hour,
       ['Lundi','Mardi','Mercredi','Jeudi','Vendredi','Samedi','Dimanche'][isodow(_local)] AS day,
       os, dt.device_type_name, device_make, app_site_name, creative_size, win_price,
       CASE WHEN win_price IS NULL OR win_price < 0 THEN NULL
            WHEN win_price <= 0.2 THEN '0-0.2' WHEN win_price <= 0.5 THEN '0.2-0.5'
            WHEN win_price <= 0.8 THEN '0.5-0.8' WHEN win_price <= 2 THEN '0.8-2'
            WHEN win_price <= 5 THEN '2-5' WHEN win_price <= 10 THEN '5-10'
            WHEN win_price <= 20 THEN '10-20' WHEN win_price <= 30 THEN '20-30'
            ELSE '30-' || CAST(CAST(floor((SELECT max(win_price) FROM auctions) + 0.5) AS BIGINT) AS VARCHAR) END AS win_interval
FROM located l LEFT JOIN device_types dt USING (device_type)
