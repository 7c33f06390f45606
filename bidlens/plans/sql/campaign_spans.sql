SELECT auction_id,
       CAST(date_diff('day', s, d) AS INTEGER) AS Days_Since_Campaign_Starts,
       CAST(date_diff('day', d, e) AS INTEGER) AS Days_Before_Campaign_Ends,
       CAST(date_diff('day', s, e) AS INTEGER) AS Campaign_Duration
FROM (SELECT auction_id, CAST(_local AS DATE) AS d,
             CAST(CASE WHEN regexp_full_match(schedule_start, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}')
                       THEN try_strptime(schedule_start, '%Y-%m-%d %H:%M:%S') END AS DATE) AS s,
             CAST(CASE WHEN regexp_full_match(schedule_end, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}')
                       THEN try_strptime(schedule_end, '%Y-%m-%d %H:%M:%S') END AS DATE) AS e
      FROM located)
