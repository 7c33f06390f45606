SELECT click, device_type_name, count(*) AS "rows",
       count(*) / sum(count(*)) OVER (PARTITION BY click) AS share
FROM report_rows GROUP BY click, device_type_name
