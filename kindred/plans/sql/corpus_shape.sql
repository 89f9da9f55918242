-- Number of corpus posts and of kept terms.
SELECT (SELECT n FROM n_posts) AS n_posts, (SELECT count(*) FROM vocab)::BIGINT AS n_terms
