-- Stored pages, one row per fetch_id.
SELECT DISTINCT fetch_id, url, status, error, fetched_at, html FROM fetch_log
