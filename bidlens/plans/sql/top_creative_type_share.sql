WITH top AS (
  SELECT creative_type, count(*) AS "rows" FROM tracking_log
  WHERE event_type = 'click' AND creative_type IS NOT NULL
  GROUP BY creative_type ORDER BY "rows" DESC, creative_type LIMIT 5)
SELECT CAST(row_number() OVER (ORDER BY "rows" DESC, creative_type) AS INTEGER) AS rank,
       creative_type, "rows", "rows" / sum("rows") OVER () AS share
FROM top
