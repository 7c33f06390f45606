SELECT auction_id,
       CASE WHEN os IS NULL THEN NULL
            ELSE os || coalesce(split_part(os_version, '.', 1), 'unknown') END AS fullOsInfo
FROM auctions
