WITH t AS (SELECT count(*) FILTER (WHERE label = 1) AS P, count(*) FILTER (WHERE label = 0) AS N FROM scored),
s AS (SELECT score, count(*) FILTER (WHERE label = 1) AS pos, count(*) FILTER (WHERE label = 0) AS neg
      FROM scored GROUP BY score),
c AS (SELECT pos, neg, sum(pos) OVER (ORDER BY score DESC) AS tp FROM s)
SELECT CASE WHEN P > 0 AND N > 0 THEN (SELECT sum(neg * (2 * tp - pos)) FROM c) / (2.0 * P * N) END AS auc FROM t
