WITH s AS (SELECT avg(win_price) AS m1, stddev_pop(win_price) AS s1, avg(win_price_loc) AS m2, stddev_pop(win_price_loc) AS s2,
                  avg(latitude) AS m3, stddev_pop(latitude) AS s3, avg(longitude) AS m4, stddev_pop(longitude) AS s4
           FROM auctions)
SELECT auction_id,
       CASE WHEN win_price IS NULL THEN NULL WHEN s1 = 0 THEN 0.0 ELSE (win_price - m1) / s1 END AS win_price,
       CASE WHEN win_price_loc IS NULL THEN NULL WHEN s2 = 0 THEN 0.0 ELSE (win_price_loc - m2) / s2 END AS win_price_loc,
       CASE WHEN latitude IS NULL THEN NULL WHEN s3 = 0 THEN 0.0 ELSE (latitude - m3) / s3 END AS latitude,
       CASE WHEN longitude IS NULL THEN NULL WHEN s4 = 0 THEN 0.0 ELSE (longitude - m4) / s4 END AS longitude
FROM auctions, s
