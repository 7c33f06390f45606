WITH c AS (
  SELECT count(*) AS n,
         count(*) FILTER (WHERE label = 1 AND prediction = 1) AS tp1, count(*) FILTER (WHERE prediction = 1) AS pp1,
         count(*) FILTER (WHERE label = 1) AS s1,
         count(*) FILTER (WHERE label = 0 AND prediction = 0) AS tp0, count(*) FILTER (WHERE prediction = 0) AS pp0,
         count(*) FILTER (WHERE label = 0) AS s0
  FROM scored WHERE split = 'test'),
m AS (
  SELECT *, CASE WHEN pp0 > 0 THEN tp0 / pp0 ELSE 0 END AS p0, CASE WHEN s0 > 0 THEN tp0 / s0 ELSE 0 END AS r0,
            CASE WHEN pp1 > 0 THEN tp1 / pp1 ELSE 0 END AS p1, CASE WHEN s1 > 0 THEN tp1 / s1 ELSE 0 END AS r1
  FROM c),
f AS (
  SELECT *, CASE WHEN p0 + r0 > 0 THEN 2 * p0 * r0 / (p0 + r0) ELSE 0 END AS f0,
            CASE WHEN p1 + r1 > 0 THEN 2 * p1 * r1 / (p1 + r1) ELSE 0 END AS f1
  FROM m)
SELECT '0' AS name, p0 AS precision, r0 AS recall, f0 AS f1, s0 AS support FROM f
UNION ALL SELECT '1', p1, r1, f1, s1 FROM f
UNION ALL SELECT 'accuracy', NULL, NULL, CASE WHEN n > 0 THEN (tp0 + tp1) / n ELSE 0 END, n FROM f
UNION ALL SELECT 'macro avg', (p0 + p1) / 2, (r0 + r1) / 2, (f0 + f1) / 2, n FROM f
UNION ALL SELECT 'weighted avg', CASE WHEN n > 0 THEN (p0 * s0 + p1 * s1) / n ELSE 0 END,
                 CASE WHEN n > 0 THEN (r0 * s0 + r1 * s1) / n ELSE 0 END,
                 CASE WHEN n > 0 THEN (f0 * s0 + f1 * s1) / n ELSE 0 END, n FROM f
