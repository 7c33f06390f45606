SELECT mediaplan_id, count(*) AS auctions, count(*) FILTER (WHERE click >= 1) AS clicked,
       count(*) FILTER (WHERE click >= 1) / count(*) AS ctr
FROM auctions GROUP BY mediaplan_id
