"""TF-IDF weights written as aggregations and joins.

Counting never leaves the JVM: each text's tokens are sorted and counted in
place, so no text and no token is shuffled for it.  Stop words are removed with
an anti join, and tokens whose lemma differs are mapped by joining a table of
just these; counts are then summed per (post, term), the only shuffle here.

Formulas (the common smoothed variant):
    N    = number of corpus posts, empty ones included
    df   = number of posts containing the term; kept when min_df <= df <= max_df
           (an int bound is a count, a float bound a fraction of N)
    idf  = ln((1 + N) / (1 + df)) + 1
    w    = tf * idf, scaled to unit Euclidean length over the post's kept terms
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from kindred.functions.text import normalized_tokens
from kindred.operators.lexicon import build_lemma_table, remove_stop_words
from kindred.session import stored
from kindred.operators.ordering import with_dense_index

MIN_DF = 2
MAX_DF = 0.8


def token_counts(corpus: DataFrame, stop_words: DataFrame, id_col: str = "post_id",
                 text_col: str = "content_text") -> DataFrame:
    """(id, token, n): occurrences of each normalised, non-stop-word token in each row's text."""
    tokens, start = F.col("_kd_tokens"), F.col("_kd_starts")
    texts = corpus.select(id_col, F.sort_array(normalized_tokens(text_col)).alias("_kd_tokens"))
    # Equal tokens are neighbours: a token's count is the way to the next one's first place.
    places = F.transform(tokens, lambda t, i: F.when((i == 0) | (t != F.get(tokens, i - 1)), i))
    runs = texts.withColumn("_kd_starts", F.filter(places, lambda i: i.isNotNull()))
    entries = F.transform(start, lambda i, j: F.struct(
        F.get(tokens, i).alias("token"), (F.coalesce(F.get(start, j + 1), F.size(tokens)) - i).cast("long").alias("n")))
    return remove_stop_words(runs.select(id_col, F.inline(entries)), stop_words)


def term_counts(corpus: DataFrame, stop_words: DataFrame, nouns: DataFrame, exceptions: DataFrame,
                id_col: str = "post_id", text_col: str = "content_text") -> DataFrame:
    """(id, term, tf): raw count of each lemmatised term in each post."""
    # The counts feed the lemma table and the result; stored, each text is normalised once.
    counts = stored(token_counts(corpus, stop_words, id_col, text_col), "token-counts")
    # Most tokens are their own lemma.  Spark knows the size of the stored rest, and sends it to the counts if small.
    changed = stored(build_lemma_table(counts.select("token"), nouns, exceptions).where("token <> lemma"), "lemmas")
    return (counts.join(changed, "token", "left")
            .groupBy(id_col, F.coalesce("lemma", "token").alias("term"))
            .agg(F.sum("n").cast("long").alias("tf")))


def corpus_size(corpus: DataFrame) -> DataFrame:
    """One row, one column ``n_posts``."""
    return corpus.agg(F.count(F.lit(1)).cast("long").alias("n_posts"))


def _bound(value: int | float, n: int) -> "F.Column":
    return F.lit(value) if isinstance(value, int) else F.lit(float(value)) * F.lit(n)


def vocabulary(tf: DataFrame, n_posts: DataFrame, min_df: int | float = MIN_DF,
               max_df: int | float = MAX_DF, with_ids: bool = True) -> DataFrame:
    """(term, [term_id,] df, idf) for the kept terms; ids follow code-point order."""
    # N is one number: read it once and use it as a literal.
    n = int(n_posts.first()["n_posts"])
    dfs = tf.groupBy("term").agg(F.count(F.lit(1)).cast("long").alias("df"))
    kept = (dfs.where((F.col("df") >= _bound(min_df, n)) & (F.col("df") <= _bound(max_df, n)))
            .withColumn("idf", F.log(F.lit(1.0 + n) / (F.lit(1.0) + F.col("df"))) + F.lit(1.0)))
    if not with_ids:
        return kept
    return with_dense_index(kept, ["term"], "term_id").select("term", "term_id", "df", "idf")


def tfidf(tf: DataFrame, vocab: DataFrame, id_col: str = "post_id") -> DataFrame:
    """(id, term, [term_id,] weight): unit-length TF-IDF over kept terms."""
    extra = ["term_id"] if "term_id" in vocab.columns else []
    raw = (tf.join(vocab.select("term", *extra, "idf"), "term")
           .withColumn("_kd_raw", F.col("tf") * F.col("idf")))
    norm = F.sqrt(F.sum(F.col("_kd_raw") * F.col("_kd_raw")).over(Window.partitionBy(id_col)))
    return raw.select(id_col, "term", *extra, (F.col("_kd_raw") / norm).alias("weight"))


def corpus_shape(n_posts: DataFrame, vocab: DataFrame) -> DataFrame:
    """One row: number of posts and number of kept terms."""
    n_terms = vocab.count()
    return n_posts.select("n_posts", F.lit(n_terms).cast("long").alias("n_terms"))
