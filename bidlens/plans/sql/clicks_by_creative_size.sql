SELECT s AS creative_size, count(*) AS clicks FROM (
  SELECT CASE WHEN list_contains(['300x50','300x100','300x250','300x600','320x50','320x100','320x480',
                                   '480x320','728x90','768x1024','1024x768'], creative_size)
              THEN creative_size END AS s
  FROM report_rows WHERE click = 1)
GROUP BY s
ORDER BY coalesce(list_position(['300x50','300x100','300x250','300x600','320x50','320x100','320x480',
                                 '480x320','728x90','768x1024','1024x768'], s), 999)
