SELECT fetch_id, url, http_status, CASE WHEN http_status IS NULL THEN 'timeout' ELSE 'http_error' END AS reason
FROM fetches WHERE http_status IS NULL OR http_status <> 200
