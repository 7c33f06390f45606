WITH g AS (SELECT *, count(*) AS _c FROM (SELECT * FROM tracking_log WHERE event_type = 'click') GROUP BY ALL)
SELECT * EXCLUDE (_c, _k) FROM (SELECT *, unnest(range(_c - 1)) AS _k FROM g WHERE _c > 1)
