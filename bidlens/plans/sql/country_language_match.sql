SELECT auction_id, device_language AS Device_language, first_language AS Country_language,
       coalesce(device_language = first_language, false) AS Device_lg_Equals_country_lg
FROM located
