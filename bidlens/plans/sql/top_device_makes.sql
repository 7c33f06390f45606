SELECT country_code, device_make, count(*) AS clicks FROM report_rows WHERE click = 1
GROUP BY country_code, device_make ORDER BY clicks DESC
