"""Token files with random access: directly addressable codes.

A token file is a Parquet table of segments in document order.  A segment holds
the ids of consecutive documents as one binary code.  Each id is cut into chunks
of ``CHUNK_BITS`` bits, lowest first.  Level 0 has the first chunk of every id,
level 1 the second chunk of those ids that have one, and so on.  A level's
bitmap tells which of its ids go on, and its directory counts the set bits
before each block of 512, so the place of an id on the next level is one
directory entry plus the bits of one block.  Any token is read that way, without
decoding its neighbours.

Parquet gives what binary part files would lack: committed writes when executors
are lost, pruning by position, and storage that only Spark can reach.
"""

from __future__ import annotations

import zlib

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kindred._worker import ship_by_value
from kindred.llm.tokens import encoder
from kindred.llm.worker import text_slices

ship_by_value(__name__)

CHUNK_BITS = 8
RANK_BLOCK = 512
SEGMENT_SCHEMA = ("part int, first_in_part long, n_tokens long, doc_ids array<bigint>, lengths array<bigint>, "
                  "codes binary")


def write_codes(ids: np.ndarray) -> bytes:
    """The code of an id array: for each level its size, chunks, bitmap and rank directory."""
    out, rest = [], ids.astype(np.uint32)
    while True:
        more = rest >> CHUNK_BITS
        goes_on = more > 0
        bitmap = np.packbits(goes_on, bitorder="little")
        bits = np.add.reduceat(goes_on, np.arange(0, len(rest), RANK_BLOCK), dtype=np.int64) if len(rest) else []
        ranks = np.concatenate([[0], np.cumsum(bits)]).astype("<u4")
        out += [np.array([len(rest)], "<u4").tobytes(), rest.astype(np.uint8).tobytes(), bitmap.tobytes(),
                ranks.tobytes()]
        if not goes_on.any():
            return b"".join(out)
        rest = more[goes_on]


class Codes:
    """Reads a segment's code: ``codes[i]`` for one id, ``codes.all()`` for all of them."""

    def __init__(self, data: bytes):
        self.levels, at = [], 0
        while at < len(data):
            n = int(np.frombuffer(data, "<u4", 1, at)[0])
            chunks = np.frombuffer(data, np.uint8, n, at + 4)
            at += 4 + n
            bitmap = np.frombuffer(data, np.uint8, -(-n // 8), at)
            at += len(bitmap)
            ranks = np.frombuffer(data, "<u4", -(-n // RANK_BLOCK) + 1, at)
            at += 4 * len(ranks)
            self.levels.append((chunks, bitmap, ranks))

    def __len__(self) -> int:
        return len(self.levels[0][0])

    def __getitem__(self, i: int) -> int:
        if not 0 <= i < len(self):
            raise IndexError(i)
        value = 0
        for level, (chunks, bitmap, ranks) in enumerate(self.levels):
            value |= int(chunks[i]) << (CHUNK_BITS * level)
            if not bitmap[i >> 3] >> (i & 7) & 1:
                return value
            block = i // RANK_BLOCK
            bits = np.unpackbits(bitmap[block * RANK_BLOCK // 8:(i >> 3) + 1], bitorder="little")
            i = int(ranks[block]) + int(bits[:i - block * RANK_BLOCK].sum())
        return value

    def all(self) -> np.ndarray:
        values = np.zeros(0, np.uint32)
        for chunks, bitmap, _ in reversed(self.levels):
            here = chunks.astype(np.uint32)
            here[np.unpackbits(bitmap, count=len(chunks), bitorder="little").astype(bool)] |= values << CHUNK_BITS
            values = here
        return values


def write_token_file(docs: DataFrame, tokenizer: str, path: str, id_col: str = "doc_id",
                     text_col: str = "text") -> None:
    """Write the ids of all documents, each closed by the end id, in ascending ``id_col`` order.

    ``tokenizer`` is the tokenizer's JSON definition.  A null text counts as
    empty; a null id sorts first; repeated rows are all written.
    """
    def segments(batches):
        part, encode, written = None, encoder(tokenizer).encode, 0
        for batch in text_slices(batches, "text"):
            part = batch.column("part")[0].as_py() if part is None else part
            ids, bounds = encode(batch.column("text"))
            yield pa.RecordBatch.from_pydict({
                "part": pa.array([part], pa.int32()), "first_in_part": [written], "n_tokens": [len(ids)],
                "doc_ids": pa.array([batch.column("doc_id").to_pylist()], pa.list_(pa.int64())),
                "lengths": pa.array([np.diff(bounds)], pa.list_(pa.int64())),
                "codes": pa.array([write_codes(ids)], pa.binary())})
            written += len(ids)

    partitions = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    rows = (docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text"))
            .repartitionByRange(partitions, "doc_id").sortWithinPartitions("doc_id")
            .withColumn("part", F.spark_partition_id()))
    rows.mapInArrow(segments, SEGMENT_SCHEMA).write.option("compression", "none").parquet(path)


def _part_starts(spark: SparkSession, path: str) -> dict[int, int]:
    """Ids before each written part; one number per part reaches the driver, however many rows it has."""
    totals = spark.read.parquet(path).groupBy("part").agg(F.sum("n_tokens").alias("n")).orderBy("part").collect()
    starts, total = {}, 0
    for row in totals:
        starts[row["part"]] = total
        total += row["n"]
    return starts


def read_token_file(spark: SparkSession, path: str, with_ids: bool = True) -> DataFrame:
    """(doc_id, start, n_tokens, ids_crc32[, ids]) of every document in the file.

    ``start`` counts the ids of all documents before it; ``ids_crc32`` covers the
    ids as little-endian unsigned 32-bit integers.
    """
    starts = _part_starts(spark, path)

    def documents(batches):
        for batch in batches:
            for row in batch.to_pylist():
                ids = Codes(row["codes"]).all().astype("<u4", copy=False)
                ends = np.cumsum(row["lengths"])
                begins = ends - row["lengths"]
                raw = memoryview(ids).cast("B")
                columns = {
                    "doc_id": pa.array(row["doc_ids"], pa.int64()),
                    "start": begins + (starts[row["part"]] + row["first_in_part"]), "n_tokens": ends - begins,
                    "ids_crc32": np.array([zlib.crc32(raw[4 * a:4 * b]) for a, b in zip(begins, ends)], np.int64)}
                if with_ids:
                    cuts = pa.array(np.append(begins, len(ids)).astype(np.int32))
                    columns["ids"] = pa.ListArray.from_arrays(cuts, pa.array(ids.astype(np.int32)))
                yield pa.RecordBatch.from_pydict(columns)

    return spark.read.parquet(path).mapInArrow(
        documents, "doc_id long, start long, n_tokens long, ids_crc32 long" + ", ids array<int>" * with_ids)


def token_at(spark: SparkSession, path: str, position: int) -> int:
    """The id at ``position`` in the whole file, from the one segment that holds it."""
    starts = _part_starts(spark, path)
    part = max((p for p, start in starts.items() if start <= position), key=starts.get, default=None)
    inside = position - starts.get(part, 0)
    found = (spark.read.parquet(path).where((F.col("part") == part) & (F.col("first_in_part") <= inside)
                                            & (F.col("first_in_part") + F.col("n_tokens") > inside))
             .select("first_in_part", "codes").first() if part is not None else None)
    if found is None:
        raise IndexError(position)
    return Codes(found["codes"])[inside - found["first_in_part"]]
