-- Kept terms with ids in code-point order, document frequency and smoothed idf.
SELECT term, term_id, df, idf FROM vocab
