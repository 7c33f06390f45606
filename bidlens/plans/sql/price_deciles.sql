WITH e AS (SELECT list_sort(list_distinct(quantile_cont(win_price, [0, 0.1, 0.2, 0.3, 0.4, 0.5, 0.6, 0.7, 0.8, 0.9, 1.0]))) AS edges
           FROM auctions WHERE win_price IS NOT NULL),
b AS (SELECT a.auction_id, a.win_price, e.edges,
             CASE WHEN a.win_price IS NOT NULL THEN
               1 + len(list_filter(e.edges[2:len(e.edges) - 1], lambda x: x < a.win_price)) END AS d
      FROM auctions a, e)
SELECT auction_id, win_price, CAST(d AS INTEGER) AS price_decile,
       CASE WHEN d IS NOT NULL THEN edges[d] END AS lower,
       CASE WHEN d IS NOT NULL THEN CASE WHEN len(edges) = 1 THEN edges[1] ELSE edges[d + 1] END END AS upper
FROM b
