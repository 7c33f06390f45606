SELECT kind, request, response_id, fetched_at, body FROM (
  SELECT *, row_number() OVER (PARTITION BY kind, request ORDER BY fetched_at DESC, response_id DESC) AS _r
  FROM api_responses WHERE http_status = 200 AND body IS NOT NULL)
WHERE _r = 1
