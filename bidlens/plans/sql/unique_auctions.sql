SELECT auction_id FROM tracking_log
WHERE event_type = 'win' AND auction_id IS NOT NULL
GROUP BY auction_id HAVING count(*) = 1
