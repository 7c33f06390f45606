SELECT country_code, count(*) AS wins FROM report_rows GROUP BY country_code
HAVING count(*) > 50 ORDER BY wins DESC
