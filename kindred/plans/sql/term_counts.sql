-- Raw count of each lemmatised term per corpus post.
SELECT post_id, term, tf FROM tf
