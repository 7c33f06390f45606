WITH c AS (SELECT count(*) FILTER (WHERE event_app_or_site = 'app') AS app,
                  count(*) FILTER (WHERE event_app_or_site = 'site') AS site
           FROM tracking_log WHERE event_type = 'click')
SELECT 'app' AS kind, app AS "rows", CASE WHEN app + site > 0 THEN app / (app + site) END AS share FROM c
UNION ALL
SELECT 'site', site, CASE WHEN app + site > 0 THEN site / (app + site) END FROM c
