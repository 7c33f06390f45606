SELECT auction_id,
       CASE WHEN strpos(creative_size, 'x') > 0 THEN substring(creative_size, 1, strpos(creative_size, 'x') - 1)
            ELSE creative_size END AS creative_size1,
       CASE WHEN strpos(creative_size, 'x') > 0 THEN substring(creative_size, strpos(creative_size, 'x') + 1) END AS creative_size2
FROM auctions
