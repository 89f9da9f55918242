-- The assembled corpus: one row per distinct url, dense ids, bodies and split tags.
SELECT post_id, url, title, author, published_at, content_path,
       CASE WHEN tags IS NULL OR tags = '' THEN []::VARCHAR[] ELSE string_split(tags, '/') END AS tags,
       content_text, body_found
FROM corpus
