-- Neighbour lists of the newest tenth of the posts (post_id >= N - N / 10) against the whole corpus.
SELECT c.post_id,
       coalesce((SELECT list({'id': t.id, 'title': n.title, 'score': t.score} ORDER BY t.rank)
                 FROM top_k t JOIN corpus n ON n.post_id = t.id WHERE t.post_id = c.post_id), []) AS recommendations
FROM corpus c
WHERE c.post_id >= (SELECT n - n // 10 FROM n_posts)
