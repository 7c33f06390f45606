SELECT c AS "column", count(v) AS "count", avg(v) AS mean,
       CASE WHEN count(v) >= 2 THEN stddev_samp(v) END AS std, min(v) AS "min",
       quantile_cont(v, 0.25) AS q25, quantile_cont(v, 0.5) AS q50, quantile_cont(v, 0.75) AS q75,
       max(v) AS "max"
FROM (SELECT unnest(['latitude', 'longitude', 'win_price', 'win_price_loc', 'deal_cpm', 'imp_multiplier']) AS c,
             unnest([latitude, longitude, win_price, win_price_loc, deal_cpm, imp_multiplier]) AS v
      FROM tracking_log WHERE event_type = 'click')
GROUP BY c
