SELECT auction_id, t AS "Timestamp",
       CAST(second(t) AS INTEGER) AS Timestamp_second, CAST(minute(t) AS INTEGER) AS Timestamp_minute,
       CAST(hour(t) AS INTEGER) AS Timestamp_hour, CAST(dayofweek(t) + 1 AS INTEGER) AS Timestamp_DayOfWeek,
       CAST(day(t) AS INTEGER) AS Timestamp_DayOfMonth, CAST(month(t) AS INTEGER) AS Timestamp_Month
FROM (SELECT auction_id, date_trunc('second', _local) AS t FROM located)
