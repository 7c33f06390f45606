SELECT count(*) AS "rows", CAST(38 AS INTEGER) AS "columns" FROM tracking_log
