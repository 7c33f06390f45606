SELECT auction_id, zone_id, zone_name, split_part(zone_name, '/', 1) AS Continent, Country_name,
       CASE WHEN zone_name IS NULL THEN NULL
            WHEN len(string_split(zone_name, '/')) > 1 THEN string_split(zone_name, '/')[2]
            ELSE string_split(zone_name, '/')[1] END AS City
FROM located
