"""From raw documents to packed training sequences, in five stages.

Each stage takes (spark, docs, data_dir), works on all that the stage before it kept,
and returns what it keeps, with the columns it was given.  The last returns token
pieces with their places in training sequences.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kindred.llm import decontamination, language_id, simhash, toxicity
from kindred.llm.packing import pack_documents
from kindred.llm.queries import TOXIC, read
from kindred.llm.tokens import default_tokenizer, tokenizer_json
from kindred.session import scratch_path, stored

ROW = "pipeline_row"


def keep_known_languages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drops documents without any letter; with no language to learn from, the others still stay."""
    model = language_id.learn_languages(docs)
    found = language_id.identify(docs, model, [F.struct(*docs.columns).alias("doc")])
    told = F.col("lang_pred") != language_id.UNDETERMINED
    return found.where(told | F.col("doc.text").rlike(r"\p{L}")).select("doc.*")


def drop_toxic(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drops documents that the classifier, learned from the labelled ones among them, calls toxic."""
    model = toxicity.learn_toxicity(docs, read(spark, data_dir, "labels"))
    found = toxicity.score_toxicity(docs, model, [F.struct(*docs.columns).alias("doc")])
    return found.where(F.col("score") < TOXIC).select("doc.*")


def numbered(docs: DataFrame) -> DataFrame:
    """Documents with a number for each row; ids may repeat or be null.  Stored, so that the numbers stay."""
    return stored(docs.withColumn(ROW, F.monotonically_increasing_id()), "numbered")


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keeps one document of each group of near-duplicates, the first of them."""
    rows = numbered(docs)
    found = simhash.near_duplicates(rows, distance=3, words=3, id_col=ROW)
    others = found.where("doc_id <> component_id").select(F.col("doc_id").alias(ROW))
    return rows.join(others, ROW, "left_anti").select(*docs.columns)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drops documents that hold a benchmark item."""
    rows = numbered(docs)
    leaks = decontamination.leaked_items(rows, read(spark, data_dir, "benchmark"), id_col=ROW)
    return rows.join(leaks.select(F.col("doc_id").alias(ROW)).distinct(), ROW, "left_anti").select(*docs.columns)


def pack_sequences(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Token pieces of the remaining documents, placed in 2048-token sequences."""
    return pack_documents(docs, tokenizer_json(default_tokenizer("word_bpe_49k.json")), 2048)


STAGES = [
    ("language ID", keep_known_languages),
    ("toxicity", drop_toxic),
    ("near-duplicates", drop_near_duplicates),
    ("benchmark decontamination", drop_benchmark_leaks),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages over the documents table; each result is written to the shared folder and read again."""
    docs = read(spark, data_dir, "documents")
    for _, stage in STAGES:
        path = scratch_path(spark, "stage")
        stage(spark, docs, data_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
