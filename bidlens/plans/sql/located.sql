-- Every auction with the lowest zone_id whose ring contains its position, and that zone's
-- country facts (first matching country by NAME or alias, lowest ISO3).
SELECT a.*, z.zone_id, z.zone_name, z.country_name AS Country_name, c.ISO3, c.first_language,
       timezone(z.zone_name, timezone('Europe/Paris', a."timestamp")) AS _local
FROM auctions a
LEFT JOIN (
  SELECT a2.auction_id, min(z2.zone_id) AS zone_id
  FROM auctions a2 JOIN zones z2
    ON a2.longitude IS NOT NULL AND a2.latitude IS NOT NULL
   AND list_sum(list_transform(range(len(z2.ring)), lambda i:
         CASE WHEN (z2.ring[i + 1].lat > a2.latitude) != (z2.ring[((i + len(z2.ring) - 1) % len(z2.ring)) + 1].lat > a2.latitude)
               AND a2.longitude < (z2.ring[((i + len(z2.ring) - 1) % len(z2.ring)) + 1].lon - z2.ring[i + 1].lon)
                                  * (a2.latitude - z2.ring[i + 1].lat)
                                  / (z2.ring[((i + len(z2.ring) - 1) % len(z2.ring)) + 1].lat - z2.ring[i + 1].lat)
                                  + z2.ring[i + 1].lon
              THEN 1 ELSE 0 END)) % 2 = 1
  GROUP BY a2.auction_id) hit ON hit.auction_id = a.auction_id
LEFT JOIN zones z ON z.zone_id = hit.zone_id
LEFT JOIN (
  SELECT name, min(ISO3) AS ISO3, arg_min(languages[1], ISO3) AS first_language
  FROM (SELECT ISO3, languages, unnest(list_prepend(NAME, aliases)) AS name FROM countries)
  GROUP BY name) c ON c.name = z.country_name
