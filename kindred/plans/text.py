"""Text normalisation jobs over the stored post bodies, one row per body file."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kindred.functions import text as T
from kindred.operators.lexicon import build_lemma_table as lemma_table, map_token_arrays
from kindred.session import stored
from kindred.sources.tables import read_table, read_table_spread


def _bodies(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table_spread(spark, data_dir, "post_bodies")


def lowercase(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unicode lower-cased text of each body."""
    return _bodies(spark, data_dir).select("content_path", T.lowercase("body").alias("text"))


def strip_punctuation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lower-cased body text with every non-word, non-space character deleted."""
    return _bodies(spark, data_dir).select("content_path", T.strip_punctuation(T.lowercase("body")).alias("text"))


def tokenize(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tokens of each body's normalised text, split on runs of white space."""
    text = T.strip_punctuation(T.lowercase("body"))
    return _bodies(spark, data_dir).select("content_path", T.tokenize(text).alias("tokens"))


def drop_short_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tokens of three or more characters of each body, order and repeats kept."""
    return _bodies(spark, data_dir).select("content_path", T.normalized_tokens("body").alias("tokens"))


def drop_stopwords(spark: SparkSession, data_dir: str, stop_words: DataFrame | None = None) -> DataFrame:
    """Tokens of each body without stop words, order and repeats kept."""
    rows = _bodies(spark, data_dir).select("content_path", T.normalized_tokens("body").alias("tokens"))
    stop = stop_words if stop_words is not None else read_table(spark, data_dir, "stop_words")
    return map_token_arrays(rows, ["content_path"], "tokens", stop_words=stop) \
        .select("content_path", "tokens")


def lemmatize(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tokens of each body mapped to their noun lemmas; unknown tokens pass through."""
    rows = stored(_bodies(spark, data_dir).select("content_path", T.normalized_tokens("body").alias("tokens")), "tokens")
    lemmas = lemma_table(rows.select(F.explode(F.array_distinct("tokens")).alias("token")), read_table(spark, data_dir, "lemma_nouns"),
                         read_table(spark, data_dir, "lemma_exceptions"))
    return map_token_arrays(rows, ["content_path"], "tokens", lookup=lemmas,
                            stop_words=read_table(spark, data_dir, "stop_words")).select("content_path", "tokens")


def preprocess_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fully normalised text of each body: lemmas joined by single spaces."""
    return lemmatize(spark, data_dir).select("content_path", F.array_join("tokens", " ").alias("text"))


def build_lemma_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """token -> lemma for every distinct non-stop-word token of the stored bodies."""
    rows = _bodies(spark, data_dir).select(F.explode(T.normalized_tokens("body")).alias("token"))
    stop = read_table(spark, data_dir, "stop_words").select(F.col("word").alias("token"))
    tokens = rows.join(stop, "token", "left_anti")
    return lemma_table(tokens, read_table(spark, data_dir, "lemma_nouns"),
                       read_table(spark, data_dir, "lemma_exceptions"))
