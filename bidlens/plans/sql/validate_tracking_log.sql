WITH r AS (SELECT *, count(*) AS _m FROM tracking_log GROUP BY ALL),
f AS (
  SELECT auction_id IS NULL AS null_auction_id,
         NOT coalesce(event_type IN ('sspwin', 'win', 'mute', 'umute', 'firstQuartile', 'midPoint',
           'thirdQuartile', 'complete', 'start', 'pause', 'slide', 'resume', 'click', 'impression'), false) AS untracked_event_type,
         "timestamp" IS NULL AS null_timestamp,
         (CASE WHEN regexp_full_match(schedule_start, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}')
               THEN try_strptime(schedule_start, '%Y-%m-%d %H:%M:%S') END) IS NULL
         OR (CASE WHEN regexp_full_match(schedule_end, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}')
               THEN try_strptime(schedule_end, '%Y-%m-%d %H:%M:%S') END) IS NULL AS bad_schedule,
         latitude IS NULL OR longitude IS NULL OR abs(latitude) > 90 OR abs(longitude) > 180 AS bad_position,
         coalesce(event_type = 'win' AND win_price IS NULL, false) AS win_without_price,
         _m
  FROM r)
SELECT rule, failed_rows FROM (
  SELECT 1 AS o, 'null_auction_id' AS rule, coalesce(sum(_m) FILTER (WHERE null_auction_id), 0) AS failed_rows FROM f
  UNION ALL SELECT 2, 'untracked_event_type', coalesce(sum(_m) FILTER (WHERE untracked_event_type), 0) FROM f
  UNION ALL SELECT 3, 'null_timestamp', coalesce(sum(_m) FILTER (WHERE null_timestamp), 0) FROM f
  UNION ALL SELECT 4, 'bad_schedule', coalesce(sum(_m) FILTER (WHERE bad_schedule), 0) FROM f
  UNION ALL SELECT 5, 'bad_position', coalesce(sum(_m) FILTER (WHERE bad_position), 0) FROM f
  UNION ALL SELECT 6, 'win_without_price', coalesce(sum(_m) FILTER (WHERE win_without_price), 0) FROM f
  UNION ALL SELECT 7, 'repeated_row', sum(_m - 1) FROM f)
ORDER BY o
