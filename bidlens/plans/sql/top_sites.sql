SELECT country_code, app_site_name, count(*) AS clicks FROM report_rows
WHERE click = 1 AND app_site_name IS NOT NULL AND app_site_name <> 'Unknown'
GROUP BY country_code, app_site_name ORDER BY clicks DESC
