-- Corpus posts whose content path has no stored body.
SELECT post_id, url, content_path FROM corpus WHERE NOT body_found
