-- Dense ids 0..N-1 in file order over the deduplicated metadata.
WITH ranked AS (
    SELECT *, row_number() OVER (PARTITION BY url ORDER BY row_no) AS rn FROM post_meta)
SELECT (row_number() OVER (ORDER BY row_no) - 1)::BIGINT AS post_id, row_no, url FROM ranked WHERE rn = 1
