SELECT auction_id,
       nullif(count(*) FILTER (WHERE event_type = 'win'), 0) AS win,
       nullif(count(*) FILTER (WHERE event_type = 'click'), 0) AS click,
       nullif(count(*) FILTER (WHERE event_type = 'impression'), 0) AS impression,
       nullif(count(*) FILTER (WHERE event_type = 'sspwin'), 0) AS sspwin
FROM tracking_log WHERE auction_id IS NOT NULL GROUP BY auction_id
