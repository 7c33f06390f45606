WITH s AS (
  SELECT country_code, sum(click) AS clicks, count(*) AS wins,
         floor((2000 * sum(click) + (SELECT sum(click) FROM report_rows))
               / (2 * (SELECT sum(click) FROM report_rows))) / 10.0 AS click_share_pct
  FROM report_rows WHERE country_code IS NOT NULL GROUP BY country_code HAVING sum(click) > 0)
SELECT c.ISO3, 'Pays: ' || c.NAME || '<br/>Nombre de clics: ' || coalesce(s.clicks::BIGINT::VARCHAR, 'NA')
       || '<br/>Nombre de win: ' || coalesce(s.wins::BIGINT::VARCHAR, 'NA') || '<br/>Taux de clics: '
       || coalesce(regexp_replace(s.click_share_pct::DOUBLE::VARCHAR, '\.0$', ''), 'NA') || '%<br/>' AS summary_text
FROM countries c LEFT JOIN s ON s.country_code = c.ISO3
