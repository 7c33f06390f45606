SELECT split, count(*) AS "rows", avg(CASE WHEN label = prediction THEN 1.0 ELSE 0.0 END) AS accuracy
FROM scored GROUP BY split
