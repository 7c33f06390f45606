WITH tracked AS (
  SELECT * FROM tracking_log WHERE event_type IN ('sspwin', 'win', 'mute', 'umute', 'firstQuartile',
    'midPoint', 'thirdQuartile', 'complete', 'start', 'pause', 'slide', 'resume', 'click', 'impression')),
top AS (
  SELECT mediaplan_id, count(*) AS "rows" FROM tracked WHERE mediaplan_id IS NOT NULL
  GROUP BY mediaplan_id ORDER BY "rows" DESC, mediaplan_id LIMIT 50)
SELECT CAST(row_number() OVER (ORDER BY "rows" DESC, mediaplan_id) AS INTEGER) AS rank, mediaplan_id, "rows",
       100.0 * "rows" / (SELECT count(*) FROM tracked) AS share_pct,
       100.0 * sum("rows") OVER () / (SELECT count(*) FROM tracked) AS top_coverage_pct
FROM top
