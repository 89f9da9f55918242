-- First metadata row (smallest row_no) of each exact url.
WITH ranked AS (
    SELECT *, row_number() OVER (PARTITION BY url ORDER BY row_no) AS rn FROM post_meta)
SELECT row_no, url, title, author, published_at, content_path, tags FROM ranked WHERE rn = 1
