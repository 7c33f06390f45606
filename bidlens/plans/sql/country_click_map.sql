WITH s AS (
  SELECT country_code, sum(click) AS clicks, count(*) AS wins,
         floor((2000 * sum(click) + (SELECT sum(click) FROM report_rows))
               / (2 * (SELECT sum(click) FROM report_rows))) / 10.0 AS click_share_pct
  FROM report_rows WHERE country_code IS NOT NULL GROUP BY country_code HAVING sum(click) > 0)
SELECT c.ISO3, c.NAME, CASE WHEN c.POP2005 <> 0 THEN c.POP2005 / 1000000.0 END AS population_millions,
       s.clicks, s.wins, s.click_share_pct,
       CASE WHEN s.clicks IS NULL OR s.clicks < 1 THEN NULL WHEN s.clicks < 10 THEN 1
            WHEN s.clicks < 50 THEN 2 WHEN s.clicks < 100 THEN 3 WHEN s.clicks < 500 THEN 4 ELSE 5 END AS click_class
FROM countries c LEFT JOIN s ON s.country_code = c.ISO3
