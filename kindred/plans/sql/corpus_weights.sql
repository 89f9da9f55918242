-- Shared CTEs: corpus (dedup by url, dense ids, bodies), normalised tokens,
-- lemmas, term counts, vocabulary and unit-length TF-IDF weights.
WITH meta AS (
    SELECT * EXCLUDE (rn) FROM (
        SELECT *, row_number() OVER (PARTITION BY url ORDER BY row_no) AS rn FROM post_meta) WHERE rn = 1
), corpus AS (
    SELECT (row_number() OVER (ORDER BY m.row_no) - 1)::BIGINT AS post_id, m.row_no, m.url, m.title, m.author,
           m.published_at, m.content_path, m.tags, b.body AS content_text, b.content_path IS NOT NULL AS body_found
    FROM meta m LEFT JOIN post_bodies b ON b.content_path = m.content_path
), raw_tokens AS (
    SELECT post_id, unnest(regexp_split_to_array(
        regexp_replace(lower(coalesce(content_text, '')), '[^\p{L}\p{N}_\t-\r\x{1c}-\x{20}\x{85}\p{Z}]', '', 'g'),
        '[\t-\r\x{1c}-\x{20}\x{85}\p{Z}]+')) AS token
    FROM corpus
), tokens AS (
    SELECT post_id, token FROM raw_tokens
    WHERE length(token) >= 3 AND token NOT IN (SELECT word FROM stop_words)
), token_set AS (
    SELECT DISTINCT token FROM tokens
), rules(suf, rep) AS (
    VALUES ('s', ''), ('ses', 's'), ('ves', 'f'), ('xes', 'x'), ('zes', 'z'),
           ('ches', 'ch'), ('shes', 'sh'), ('men', 'man'), ('ies', 'y')
), candidates AS (
    SELECT token, token AS cand FROM token_set
    UNION ALL
    SELECT t.token, e.lemma FROM token_set t JOIN lemma_exceptions e ON e.token = t.token
    UNION ALL
    SELECT t.token, left(t.token, length(t.token) - length(r.suf)) || r.rep
    FROM token_set t CROSS JOIN rules r
    WHERE suffix(t.token, r.suf) AND t.token NOT IN (SELECT token FROM lemma_exceptions)
), lemmas AS (
    SELECT t.token, coalesce(b.lemma, t.token) AS lemma FROM token_set t LEFT JOIN (
        SELECT c.token, first(c.cand ORDER BY length(c.cand), c.cand) AS lemma
        FROM candidates c JOIN lemma_nouns n ON n.lemma = c.cand GROUP BY c.token) b ON b.token = t.token
), tf AS (
    SELECT k.post_id, l.lemma AS term, count(*)::BIGINT AS tf
    FROM tokens k JOIN lemmas l ON l.token = k.token GROUP BY ALL
), n_posts AS (
    SELECT count(*)::BIGINT AS n FROM corpus
), vocab AS (
    SELECT term, (row_number() OVER (ORDER BY term) - 1)::BIGINT AS term_id, df,
           ln((1 + n) / (1 + df)) + 1 AS idf
    FROM (SELECT term, count(*)::BIGINT AS df FROM tf GROUP BY term), n_posts
    WHERE df >= 2 AND df <= 0.8 * n
), weights AS (
    SELECT post_id, term, term_id, raw / sqrt(sum(raw * raw) OVER (PARTITION BY post_id)) AS weight
    FROM (SELECT t.post_id, t.term, v.term_id, t.tf * v.idf AS raw FROM tf t JOIN vocab v USING (term))
), pairs AS (
    SELECT a.post_id, b.post_id AS id, round(sum(a.weight * b.weight), 9) AS score
    FROM weights a JOIN weights b USING (term) GROUP BY ALL
), top_k AS (
    SELECT post_id, rank, id, score FROM (
        SELECT *, row_number() OVER (PARTITION BY post_id ORDER BY score DESC, id)::INTEGER AS rank
        FROM pairs WHERE id <> post_id AND score >= 0.4) WHERE rank <= 5
)
