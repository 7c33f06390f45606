SELECT Country_name, country_code, day, sum(click) AS clicks, count(*) AS wins,
       floor((2000 * sum(click) + count(*)) / (2 * count(*))) / 1000.0 AS ctr
FROM report_rows GROUP BY Country_name, country_code, day HAVING sum(click) > 0
