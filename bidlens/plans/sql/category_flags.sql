SELECT DISTINCT auction_id, token
FROM (SELECT auction_id,
             replace(substring(unnest(string_split(site_or_app_categories, ',')), 1, 5), '-', '') AS token
      FROM auctions WHERE site_or_app_categories IS NOT NULL)
WHERE token <> ''
