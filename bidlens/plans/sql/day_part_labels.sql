SELECT auction_id, Timestamp_hour,
       CASE WHEN Timestamp_hour IS NULL THEN NULL WHEN Timestamp_hour <= 8 THEN 'nuit'
            WHEN Timestamp_hour <= 12 THEN 'Matin' WHEN Timestamp_hour <= 18 THEN 'Aprem' ELSE 'Soir' END AS day_part
FROM report_rows
