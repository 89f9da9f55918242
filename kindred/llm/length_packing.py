"""Packing by the histogram of lengths, shortest pack first, with documents cut only to fill what would be padding.

Every document becomes token ids closed by an end id; full sequences are cut off a long
one, and what is left of it is packed.  Rows are dealt into groups of about
``GROUP_DOCUMENTS`` and each group is packed by its own histogram:

1. **Patterns.**  Lengths are placed longest first, all rows of one length together.
   They go to the sequences that hold the fewest tokens.  Sequences filled alike form one
   pattern with a count, so a step changes a few counts, however many rows there are.
2. **Ranks.**  The n-th row of a length takes the n-th place that the patterns have for it.
3. **Gaps.**  Where many rows have the same awkward length, sequences stay part-filled.
   The emptiest are then taken apart, and their rows are cut to fill the gaps of the others.

Groups are dealt by row, not by document id, so repeated ids or lengths don't make one
large; each wastes less than two sequences beside gaps under ``SMALL_GAP`` tokens.
"""

from __future__ import annotations

import heapq
import zlib

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kindred._worker import ship_by_value
from kindred.llm.packing import token_pieces

ship_by_value(__name__)

GROUP_DOCUMENTS = 16_384
# A gap of fewer tokens is padded; cutting a document for it would do more harm.
SMALL_GAP = 8


def shortest_pack_first(lengths: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray]:
    """(sequence, offset) of each length; lengths are positive and in descending order."""
    sequence, offset = np.zeros(len(lengths), np.int64), np.zeros(len(lengths), np.int64)
    counts = np.bincount(lengths, minlength=1)
    patterns: list[tuple[int, int, int]] = []  # (-room, first sequence, sequences filled alike), emptiest on top
    placed = opened = 0
    for length in np.flatnonzero(counts)[::-1].tolist():
        left = int(counts[length])
        while left:
            if patterns and -patterns[0][0] >= length:
                room, first, alike = heapq.heappop(patterns)
                room = -room
            else:
                # As many as this length alone fills; the next turns of the loop fill them.
                room, first, alike = capacity, opened, max(1, left // (capacity // length))
                opened += alike
            used = min(left, alike)
            sequence[placed:placed + used] = np.arange(first, first + used)
            offset[placed:placed + used] = capacity - room
            if alike > used:
                heapq.heappush(patterns, (-room, first + used, alike - used))
            if room > length:
                heapq.heappush(patterns, (length - room, first, used))
            placed, left = placed + used, left - used
    return sequence, offset


def fill_gaps(lengths: np.ndarray, sequence: np.ndarray, capacity: int) -> tuple[np.ndarray, ...]:
    """Cuts the rows of the emptiest sequences to fill the gaps of the others.

    Returns which rows are moved, and for their parts (row, start, length, sequence, offset).
    """
    room = capacity - np.bincount(sequence, weights=lengths).astype(np.int64)
    order = np.argsort(-room, kind="stable")
    gaps = np.where(room[order] >= SMALL_GAP, room[order], 0)
    # As many sequences as the gaps of those after them can take.
    apart = int(np.count_nonzero(np.cumsum(capacity - room[order]) <= gaps.sum() - np.cumsum(gaps)))
    moved = np.isin(sequence, order[:apart])
    rows, targets = np.flatnonzero(moved), order[apart:][gaps[apart:] > 0]
    row_ends, gap_ends = np.cumsum(lengths[rows]), np.cumsum(room[targets])
    total = row_ends[-1] if len(rows) else 0
    ends = np.union1d(row_ends, gap_ends[gap_ends < total])
    starts = np.append(0, ends)[:-1]
    row, gap = np.searchsorted(row_ends, starts, "right"), np.searchsorted(gap_ends, starts, "right")
    return (moved, rows[row], starts - (row_ends - lengths[rows])[row], ends - starts, targets[gap],
            capacity - gap_ends[gap] + starts)


def pack_by_length(docs: DataFrame, tokenizer: str, capacity: int = 1024, id_col: str = "doc_id",
                   text_col: str = "text", with_ids: bool = True) -> DataFrame:
    """(doc_id, start, length, ids_crc32, doc_tokens, sequence_id, offset[, ids]) of placed pieces.

    ``start`` counts the document's ids before the piece, ``doc_tokens`` all of them, and
    ``offset`` is the piece's place in its sequence, gapless from 0.  A null or empty
    text is the end id alone; repeated rows are all packed; an empty table stays empty.
    """
    columns = ["doc_id", "start", "length", "ids_crc32", "doc_tokens"]
    ids = F.col("ids") if with_ids else F.when(F.col("length") < capacity, F.col("ids")).alias("ids")
    groups = max(1, -(-docs.count() // GROUP_DOCUMENTS))
    rows = token_pieces(docs, tokenizer, capacity, id_col, text_col).select(
        *columns, ids, F.pmod(F.xxhash64(F.monotonically_increasing_id()), F.lit(groups)).alias("packing_group"))

    def place(key, table):
        table = table.drop_columns("packing_group").take(pc.sort_indices(
            table, [("length", "descending"), ("doc_id", "ascending"), ("start", "ascending")]))
        lengths = table.column("length").to_numpy()
        sequence, offset = shortest_pack_first(lengths, capacity)
        moved, row, start, length, new_sequence, new_offset = fill_gaps(lengths, sequence, capacity)
        source = table.column("ids").combine_chunks()
        parts = [source[r].values.to_numpy()[a:a + n] for r, a, n in zip(row.tolist(), start.tolist(), length.tolist())]
        cut = table.take(pa.array(row))
        cut = pa.table({
            "doc_id": cut.column("doc_id"), "start": pc.add(cut.column("start"), pa.array(start)),
            "length": pa.array(length, pa.int64()),
            "ids_crc32": pa.array([zlib.crc32(p.astype("<u4").tobytes()) for p in parts], pa.int64()),
            "doc_tokens": cut.column("doc_tokens"), "ids": pa.array(parts, pa.list_(pa.int32()))})
        kept = pa.array(~moved)
        out = pa.concat_tables([table.filter(kept).cast(cut.schema), cut])
        at = np.append(sequence[~moved], new_sequence) + (key[0].as_py() << 32)
        out = out.append_column("sequence_id", pa.array(at)).append_column(
            "offset", pa.array(np.append(offset[~moved], new_offset)))
        return out if with_ids else out.drop_columns("ids")

    kind = rows.schema["doc_id"].dataType.simpleString()
    return rows.groupBy("packing_group").applyInArrow(
        place, f"doc_id {kind}, start long, length long, ids_crc32 long, doc_tokens long"
               + ", ids array<int>" * with_ids + ", sequence_id long, offset long")
