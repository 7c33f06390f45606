SELECT mediaplan_id,
       count(DISTINCT auction_id) FILTER (WHERE event_type = 'start') AS starts,
       count(DISTINCT auction_id) FILTER (WHERE event_type = 'firstQuartile') AS first_quartiles,
       count(DISTINCT auction_id) FILTER (WHERE event_type = 'midPoint') AS midpoints,
       count(DISTINCT auction_id) FILTER (WHERE event_type = 'thirdQuartile') AS third_quartiles,
       count(DISTINCT auction_id) FILTER (WHERE event_type = 'complete') AS completes,
       CASE WHEN count(DISTINCT auction_id) FILTER (WHERE event_type = 'start') > 0
            THEN count(DISTINCT auction_id) FILTER (WHERE event_type = 'complete')
                 / count(DISTINCT auction_id) FILTER (WHERE event_type = 'start') END AS completion_rate
FROM tracking_log WHERE creative_type = 'video' AND auction_id IS NOT NULL
GROUP BY mediaplan_id
