-- Reference scored auctions: fixed score with ties, split by logged time.
SELECT auction_id, CASE WHEN click >= 1 THEN 1 ELSE 0 END AS label,
       least(floor(coalesce(win_price, 0)), 20) / 20.0 AS score,
       CASE WHEN least(floor(coalesce(win_price, 0)), 20) / 20.0 >= 0.5 THEN 1 ELSE 0 END AS prediction,
       CASE WHEN "timestamp" < TIMESTAMP '2026-11-22 00:00:00' THEN 'train' ELSE 'test' END AS split
FROM auctions
