SELECT win_interval, count(*) AS clicks, count(*) / sum(count(*)) OVER () AS share
FROM report_rows WHERE click = 1 GROUP BY win_interval
