-- Smoothed inverse document frequency of every kept term.
SELECT term, df, idf FROM vocab
