-- Deduplicated posts with the body stored at their exact content path, missing ones kept.
WITH ranked AS (
    SELECT *, row_number() OVER (PARTITION BY url ORDER BY row_no) AS rn FROM post_meta)
SELECT m.row_no, m.url, m.content_path, b.body AS content_text, b.content_path IS NOT NULL AS body_found
FROM ranked m LEFT JOIN post_bodies b ON b.content_path = m.content_path
WHERE m.rn = 1
