SELECT CAST(coalesce(sum(click), 0) AS BIGINT) AS total_clicks FROM report_rows
