SELECT split, label, count(*) FILTER (WHERE prediction = 0) AS predicted_0,
       count(*) FILTER (WHERE prediction = 1) AS predicted_1
FROM scored GROUP BY split, label
