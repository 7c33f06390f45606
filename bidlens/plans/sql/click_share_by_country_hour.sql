SELECT Country_name, country_code, Timestamp_hour, sum(click) AS clicks, count(*) AS wins,
       CASE WHEN (SELECT sum(click) FROM report_rows) > 0
            THEN floor((20000 * sum(click) + (SELECT sum(click) FROM report_rows))
                       / (2 * (SELECT sum(click) FROM report_rows))) / 100.0 END AS click_share_pct
FROM report_rows GROUP BY Country_name, country_code, Timestamp_hour
