SELECT Country_name, country_code, sum(click) AS clicks, count(*) AS wins,
       floor((2000 * sum(click) + (SELECT sum(click) FROM report_rows))
             / (2 * (SELECT sum(click) FROM report_rows))) / 10.0 AS click_share_pct
FROM report_rows GROUP BY Country_name, country_code HAVING sum(click) > 0
