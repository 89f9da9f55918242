"""The recommender: metadata and bodies -> TF-IDF -> exact cosine top-k -> JSON Lines.

Each job takes the folder holding the input tables.  Jobs that write files
take an output folder; without one they use a new folder under the shared
checkpoint location.  Results are read back from what was written, so the
returned DataFrame is exactly the file contents and nothing is computed twice.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import cached_property

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kindred.operators import corpus as corpus_ops
from kindred.operators import similarity as sim
from kindred.operators import tfidf as tf_ops
from kindred.operators.recommend import nest_recommendations
from kindred.session import scratch_path, stored
from kindred.sources import recommendations as rec_io
from kindred.sources.tables import read_table


@dataclass
class Lexicon:
    stop_words: DataFrame
    nouns: DataFrame
    exceptions: DataFrame

    @classmethod
    def read(cls, spark: SparkSession, data_dir: str) -> "Lexicon":
        return cls(read_table(spark, data_dir, "stop_words"), read_table(spark, data_dir, "lemma_nouns"),
                   read_table(spark, data_dir, "lemma_exceptions"))


@dataclass
class Weights:
    """Everything the scoring steps need; what is read more than once is stored once."""
    n_posts: DataFrame
    tf: DataFrame
    vocab: DataFrame
    weights: DataFrame

    @cached_property
    def folder(self) -> str:
        """Where the vectors are stored."""
        path = scratch_path(self.weights.sparkSession, "vectors")
        sim.post_vectors(self.weights).write.parquet(path)
        return path

    @cached_property
    def vectors(self) -> DataFrame:
        return self.weights.sparkSession.read.parquet(self.folder)


def read_corpus(spark: SparkSession, data_dir: str, keep_ids: bool = False) -> DataFrame:
    """The corpus table from post_meta and post_bodies: one row per distinct url with its body."""
    meta = read_table(spark, data_dir, "post_meta")
    bodies = read_table(spark, data_dir, "post_bodies")
    return corpus_ops.assemble_corpus(meta, bodies, keep_ids=keep_ids)


def fit_weights(corpus: DataFrame, lexicon: Lexicon, min_df: int | float = tf_ops.MIN_DF,
                max_df: int | float = tf_ops.MAX_DF, text_col: str = "content_text") -> Weights:
    """Term counts, vocabulary and unit-length weights for ``corpus`` (post_id, text)."""
    posts = corpus.select("post_id", text_col)
    n_posts = tf_ops.corpus_size(posts)
    tf = stored(tf_ops.term_counts(posts, lexicon.stop_words, lexicon.nouns, lexicon.exceptions,
                                   text_col=text_col), "term-counts")
    vocab = stored(tf_ops.vocabulary(tf, n_posts, min_df, max_df), "vocabulary")
    weights = tf_ops.tfidf(tf, vocab)
    return Weights(n_posts, tf, vocab, weights)


def neighbours(w: Weights, k: int = sim.TOP_K, min_score: float = sim.MIN_SCORE,
               queries: DataFrame | None = None) -> DataFrame:
    """Top k neighbours per post (or per query post) from fitted weights, by the block join."""
    return sim.top_k_neighbours(w.vectors, k=k, min_score=min_score, queries=queries, folder=w.folder)


def recommend_corpus(corpus: DataFrame, lexicon: Lexicon, k: int = sim.TOP_K,
                     min_score: float = sim.MIN_SCORE, min_df: int | float = tf_ops.MIN_DF,
                     max_df: int | float = tf_ops.MAX_DF) -> DataFrame:
    """Nested recommendations for a corpus with post_id, title and content_text."""
    w = fit_weights(corpus, lexicon, min_df, max_df)
    return nest_recommendations(neighbours(w, k, min_score), corpus.select("post_id", "title"))


def recommend(spark: SparkSession, data_dir: str, out_dir: str | None = None, k: int = sim.TOP_K,
              min_score: float = sim.MIN_SCORE, keep_ids: bool = False) -> DataFrame:
    """The whole recommender over post_meta and post_bodies, written as JSON Lines.

    Writes ``<out>/recommendations`` (one JSON object per post, nulls kept,
    non-ASCII unescaped) and ``<out>/missing_bodies`` (posts whose body was not
    found), and returns the written records.
    """
    out = out_dir or scratch_path(spark, "recommend")
    corpus = stored(read_corpus(spark, data_dir, keep_ids=keep_ids), "corpus")
    corpus_ops.missing_bodies(corpus).write.mode("overwrite").parquet(f"{out}/missing_bodies")
    records = recommend_corpus(corpus, Lexicon.read(spark, data_dir), k, min_score)
    path = f"{out}/recommendations"
    rec_io.write_recommendations(records, path)
    return rec_io.read_recommendations(spark, path)


def refresh_recommendations(spark: SparkSession, corpus_path: str, table: str, lexicon: Lexicon) -> DataFrame:
    """Bring the recommendations table up to date with the corpus table and tell whose lists changed.

    ``change`` is new for a post that the table lacked, changed when the ordered
    ids of its neighbours differ, and same otherwise.  Every refresh is a
    new folder of the table, the highest version counts, and without new posts
    nothing is written.  The corpus only grows, so equal sizes mean equal posts.
    """
    corpus = spark.read.parquet(corpus_path)
    try:
        versions = spark.read.parquet(table)
        version = versions.agg(F.max("version")).first()[0]
        before = versions.where(F.col("version") == version).drop("version")
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        version, before = -1, None
    if before is not None and before.count() == corpus.count():
        return before.withColumn("change", F.lit("same"))
    records = recommend_corpus(corpus, lexicon)
    if before is None:
        records = records.withColumn("change", F.lit("new"))
    else:
        old = before.select("post_id", F.col("recommendations.id").alias("_kd_old"))
        change = (F.when(F.col("_kd_old").isNull(), "new").when(F.col("_kd_old") == F.col("recommendations.id"), "same")
                  .otherwise("changed"))
        records = records.join(old, "post_id", "left").withColumn("change", change).drop("_kd_old")
    records.write.mode("overwrite").parquet(f"{table}/version={version + 1}")
    return spark.read.parquet(f"{table}/version={version + 1}")


def recommend_with_given_ids(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """The recommender keeping each post's metadata row number as its id."""
    return recommend(spark, data_dir, out_dir, keep_ids=True)


def score_new_posts(spark: SparkSession, data_dir: str, cutoff: int | None = None,
                    k: int = sim.TOP_K, min_score: float = sim.MIN_SCORE) -> DataFrame:
    """Neighbours of the newest posts (post_id >= cutoff) against the whole corpus.

    Weights are fitted on the whole corpus; only the new block is scored
    against it.  The default cutoff leaves the last 10% of ids as new.
    """
    corpus = stored(read_corpus(spark, data_dir), "corpus")
    w = fit_weights(corpus, Lexicon.read(spark, data_dir))
    if cutoff is None:
        n = w.n_posts.first()["n_posts"]
        cutoff = n - n // 10
    new_posts = corpus.where(F.col("post_id") >= cutoff).select("post_id", "title")
    queries = w.vectors.where(F.col("post_id") >= cutoff)
    top = neighbours(w, k, min_score, queries=queries)
    return nest_recommendations(top, corpus.select("post_id", "title")).join(
        new_posts.select("post_id"), "post_id").select("post_id", "recommendations")


def write_recommendations(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Run the recommender into ``out_dir`` (overwritten) and return the JSON Lines read back.

    Each line holds post_id, title and recommendations; a null title is
    written as null and non-ASCII text appears as itself.
    """
    out = out_dir or scratch_path(spark, "recommend-lines")
    recommend(spark, data_dir, out)
    return rec_io.read_recommendations(spark, f"{out}/recommendations")
