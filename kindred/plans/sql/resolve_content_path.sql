-- Readable body location: absolute paths unchanged, relative ones under 'crawler/'.
SELECT row_no, CASE WHEN content_path LIKE '/%' THEN content_path ELSE 'crawler/' || content_path END AS path
FROM post_meta
