SELECT label, "rows", (SELECT count(*) FROM auctions) / (2.0 * "rows") AS weight
FROM (SELECT CAST(CASE WHEN click >= 1 THEN 1 ELSE 0 END AS INTEGER) AS label, count(*) AS "rows"
      FROM auctions GROUP BY 1)
