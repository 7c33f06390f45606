SELECT day, sum(click) AS clicks, count(*) AS wins,
       floor((20000 * sum(click) + count(*)) / (2 * count(*))) / 100.0 AS ctr_pct
FROM report_rows GROUP BY day
ORDER BY coalesce(list_position(['Lundi','Mardi','Mercredi','Jeudi','Vendredi','Samedi','Dimanche'], day), 99)
