"""Corpus preparation jobs over a folder of tables.

Each job reads its whole table, applies one operator of this package and returns its
full result.  A held-out row is one that a classifier never learned from, by a
checksum of its id, so its prediction can be judged.
"""

from __future__ import annotations

from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from kindred.llm import decontamination, language_id, main_text, quality, simhash, token_files, toxicity, vector_search
from kindred.llm.length_packing import pack_by_length
from kindred.llm.packing import pack_documents
from kindred.llm.phrases import mine_collocations
from kindred.llm.tokens import default_tokenizer, tokenizer_json
from kindred.session import scratch_path
from kindred.sources.tables import table_path

GOOD_QUALITY, TOXIC = 0.3, 0.7


# What :func:`collocations` returns, stated for DuckDB.
COLLOCATIONS_SQL = Path(__file__).with_name("collocations.sql").read_text(encoding="utf-8")


def read(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, name))


def _held_out(folds: int, fold: int) -> Column:
    return F.crc32(F.col("doc_id").cast("string")) % folds == fold


def pack_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents as token pieces, placed in as few 2048-token sequences as the packing finds."""
    tokenizer = tokenizer_json(default_tokenizer("word_bpe_49k.json"))
    return pack_documents(read(spark, data_dir, "documents"), tokenizer, 2048, with_ids=False) \
        .select("doc_id", "piece", "start", "length", "ids_crc32", "sequence_id", "offset")


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten vectors of largest integer inner product for every hundredth embedding."""
    path = scratch_path(spark, "vectors")
    vector_search.integer_vectors(read(spark, data_dir, "embeddings"), "vec_id", "embedding").write.parquet(path)
    vectors = spark.read.parquet(path)
    return vector_search.top_k(vectors, vectors.where("vec_id % 100 = 0"), 10)


def leaked_benchmark_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every benchmark item found in a document, up to a fifth of its words edited."""
    return decontamination.leaked_items(read(spark, data_dir, "documents"), read(spark, data_dir, "benchmark"))


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The main text of every stored web page."""
    return main_text.extract_main_text(read(spark, data_dir, "pages").select("page_id", "url", "html"))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The language of every document, learned from three of four of them."""
    docs = read(spark, data_dir, "documents").select("doc_id", "text", "lang")
    model = language_id.learn_languages(docs.where(~_held_out(4, 2)))
    return language_id.identify(docs, model, [F.col("doc_id"), _held_out(4, 2).alias("held_out")])


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """The quality score of every document, learned from four of five labelled ones."""
    docs = read(spark, data_dir, "documents")
    network = quality.learn_quality(docs, read(spark, data_dir, "labels").where(~_held_out(5, 0)))
    return quality.score_quality(docs, network, [F.col("doc_id"), _held_out(5, 0).alias("held_out")]) \
        .withColumn("predicted", (F.col("score") >= GOOD_QUALITY).cast("int"))


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's SimHash fingerprint and the smallest document it is linked to."""
    found = simhash.near_duplicates(read(spark, data_dir, "documents"), distance=3, words=3)
    return found.select("doc_id", F.lower(F.lpad(F.hex("fp"), 16, "0")).alias("fingerprint"), "component_id")


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """The toxicity score of every document, learned from two of three labelled ones."""
    docs = read(spark, data_dir, "documents")
    model = toxicity.learn_toxicity(docs, read(spark, data_dir, "labels").where(~_held_out(3, 1)))
    return toxicity.score_toxicity(docs, model, [F.col("doc_id"), _held_out(3, 1).alias("held_out")]) \
        .withColumn("predicted", (F.col("score") >= TOXIC).cast("int"))


def token_file_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Writes the token file of all documents and returns where each document lies in it."""
    path = scratch_path(spark, "token-file")
    tokenizer = tokenizer_json(default_tokenizer("byte_bpe_50k.json"))
    token_files.write_token_file(read(spark, data_dir, "documents"), tokenizer, path)
    return token_files.read_token_file(spark, path, with_ids=False)


def pack_by_length_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents as token pieces in 1024-token sequences with next to no padding."""
    tokenizer = tokenizer_json(default_tokenizer("byte_bpe_50k.json"))
    return pack_by_length(read(spark, data_dir, "documents"), tokenizer, 1024, with_ids=False)


def collocations(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 2,000 strongest phrases of two to four words of each language."""
    return mine_collocations(read(spark, data_dir, "documents"), least=30, most=2000)
