"""Best-fit packing of documents into fixed-length training sequences.

Every document becomes token ids closed by an end id.  One longer than a
sequence is cut into sequence-sized pieces and a shorter last one; nothing else
is cut.  Pieces are then dealt by hash into groups of about ``GROUP_PIECES``,
and each group is packed on its own by the sum-of-squares rule: a piece goes
where the sum, over all residual gaps, of the squared number of open sequences
with that gap becomes smallest.  That keeps many different gaps open, so later
pieces find exact fits.  Long pieces are placed first.

A group is bounded whatever the input holds, so packing needs one shuffle of
narrow rows and no task sees more than its group; what a group wastes is a few
part-filled sequences (about half a percent of all).
"""

from __future__ import annotations

import zlib

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kindred._worker import ship_by_value
from kindred.llm.tokens import encoder
from kindred.llm.worker import text_slices

ship_by_value(__name__)

GROUP_PIECES = 8192


def token_pieces(docs: DataFrame, tokenizer: str, capacity: int = 2048, id_col: str = "doc_id",
                 text_col: str = "text", with_ids: bool = True) -> DataFrame:
    """(doc_id, piece, start, length, ids_crc32, doc_tokens[, ids]): each document's token ids, cut at ``capacity``.

    ``tokenizer`` is the tokenizer's JSON definition.  A null or empty text is
    the end id alone, so every row gives at least one piece.  Repeated rows
    give repeated pieces.  ``ids_crc32`` covers the ids as little-endian
    unsigned 32-bit integers, and ``doc_tokens`` counts all ids of the document.
    """
    def cut(batches):
        encode = encoder(tokenizer).encode
        for batch in text_slices(batches, "text"):
            ids, bounds = encode(batch.column("text"))
            sizes = np.diff(bounds)
            pieces = -(-sizes // capacity)
            row = np.repeat(np.arange(len(sizes)), pieces)
            piece = np.arange(len(row)) - np.repeat(np.cumsum(pieces) - pieces, pieces)
            begin = bounds[row] + piece * capacity
            end = np.minimum(begin + capacity, bounds[row + 1])
            raw = memoryview(ids.astype("<u4", copy=False)).cast("B")
            columns = {
                "doc_id": batch.column("doc_id").take(pa.array(row)), "piece": piece.astype(np.int32),
                "start": piece * capacity, "length": end - begin,
                "ids_crc32": np.array([zlib.crc32(raw[4 * a:4 * b]) for a, b in zip(begin, end)], np.int64),
                "doc_tokens": sizes[row]}
            if with_ids:
                cuts = np.append(begin, end[-1]).astype(np.int32)
                columns["ids"] = pa.ListArray.from_arrays(pa.array(cuts), pa.array(ids.astype(np.int32)))
            yield pa.RecordBatch.from_pydict(columns)

    rows = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text"))
    return rows.mapInArrow(cut, f"doc_id {rows.schema['doc_id'].dataType.simpleString()}, piece int, start long, "
                                "length long, ids_crc32 long, doc_tokens long" + ", ids array<int>" * with_ids)


def place(lengths: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray]:
    """(sequence, offset) of each length, placed in the given order by the sum-of-squares rule."""
    count = np.zeros(capacity + 1, np.int64)  # open sequences by residual gap
    by_gap: dict[int, list[int]] = {}
    sequence, offset = np.zeros(len(lengths), np.int64), np.zeros(len(lengths), np.int64)
    opened = 0
    for i, size in enumerate(lengths.tolist()):
        if size < capacity:
            # Moving a sequence from gap g to g - size changes the sum by 2 (n[g - size] - n[g] + 1);
            # a full sequence is no longer open, so closing one only takes away.
            before = count[size:capacity]
            change = 2 * (count[:capacity - size] - before + 1)
            change[0] = 1 - 2 * before[0]
            change[before == 0] = np.iinfo(np.int64).max
            best = int(change.argmin())
            if change[best] <= 2 * count[capacity - size] + 1:
                gap = best + size
                seq = by_gap[gap].pop()
                count[gap] -= 1
                sequence[i], offset[i] = seq, capacity - gap
                if best:
                    count[best] += 1
                    by_gap.setdefault(best, []).append(seq)
                continue
            count[capacity - size] += 1
            by_gap.setdefault(capacity - size, []).append(opened)
        sequence[i] = opened
        opened += 1
    return sequence, offset


def pack(pieces: DataFrame, documents: int, capacity: int = 2048) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to pieces (doc_id, piece, length and any others).

    ``documents`` (how many there are, roughly) sets the number of groups.
    Offsets in a sequence run on from 0 without a gap.  An empty table stays empty.
    """
    groups = max(1, -(-documents // GROUP_PIECES))

    def fill(key, table):
        order = pc.sort_indices(table, [("length", "descending"), ("doc_id", "ascending"), ("piece", "ascending")])
        table = table.take(order).drop_columns("packing_group")
        sequence, offset = place(table.column("length").to_numpy(), capacity)
        return (table.append_column("sequence_id", pa.array(sequence + (key[0].as_py() << 32)))
                .append_column("offset", pa.array(offset)))

    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in pieces.schema)
    return (pieces.withColumn("packing_group", F.pmod(F.xxhash64("doc_id", "piece"), F.lit(groups)))
            .groupBy("packing_group").applyInArrow(fill, f"{schema}, sequence_id long, offset long"))


def pack_documents(docs: DataFrame, tokenizer: str, capacity: int = 2048, with_ids: bool = True) -> DataFrame:
    """Documents (doc_id, text) to placed pieces; see :func:`token_pieces` and :func:`pack`."""
    return pack(token_pieces(docs, tokenizer, capacity, with_ids=with_ids), docs.count(), capacity)
