-- Unit-length TF-IDF weight of each kept term in each post.
SELECT post_id, term, weight FROM weights
