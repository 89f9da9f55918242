"""Finding benchmark passages in documents, word edits included.

Texts are strings over words: lower case, letters and digits only.  An item has
leaked into a document when some passage lies within ``max_share`` of the item's
word count in edit distance.

**Candidates.**  An edit changes at most q of the runs of q words in an item of n words.
With k edits allowed, a leaked passage therefore still has n + 1 - q (k + 1) of them, and
inserted and deleted words shift these against each other by k places at most.  q is the
largest length for which at least one run is left.  Places with so many shared runs are
looked up for all items at once; no leaked passage can be missed.

**Verification.**  The exact edit distance between the item and the best passage near
the candidate's place decides.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kindred._worker import ship_by_value
from kindred.llm.worker import text_slices

ship_by_value(__name__)

FILTER_BITS = 20
# Words looked up at a time; the runs they share with items are held in memory.
WORDS_AT_ONCE = 1 << 16
# Items searched for at a time; a larger benchmark takes more passes over the documents.
ITEMS_AT_ONCE = 20_000


def words_of(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """(hashes, bounds): a 64-bit hash of each word; text i has the slice bounds[i]:bounds[i + 1]."""
    from xxhash import xxh64_intdigest

    split = pc.utf8_split_whitespace(pc.fill_null(texts, ""))
    words = split.flatten().dictionary_encode()
    plain = pc.replace_substring_regex(pc.utf8_lower(words.dictionary), r"[^\pL\pN]+", "")
    distinct = np.fromiter(map(xxh64_intdigest, plain.to_numpy(zero_copy_only=False)), np.uint64, len(plain)) | np.uint64(1)
    distinct[pc.equal(plain, "").to_numpy(zero_copy_only=False)] = 0
    hashes = distinct[words.indices.to_numpy()]
    sizes = pc.list_value_length(split).to_numpy(zero_copy_only=False).astype(np.int64)
    kept = np.concatenate([[0], np.cumsum(hashes != 0)])
    return hashes[hashes != 0], kept[np.concatenate([[0], np.cumsum(sizes)])]


def run_keys(words: np.ndarray, size: int) -> np.ndarray:
    """One key for each run of ``size`` words, by where it starts."""
    count = max(0, len(words) - size + 1)
    keys = np.zeros(count, np.uint64)
    for i in range(size):
        keys = (keys ^ words[i:i + count]) * np.uint64(0x9E3779B97F4A7C15)
        keys ^= keys >> np.uint64(29)
    return keys


def best_match(item: np.ndarray, passage: np.ndarray) -> tuple[int, int]:
    """(distance, end): the least edit distance of the item to any part of the passage, and where that part ends.

    Myers' bit-parallel recurrence, one integer of len(item) bits for each column.
    """
    masks: dict[int, int] = {}
    for i, w in enumerate(item.tolist()):
        masks[w] = masks.get(w, 0) | 1 << i
    full, last = (1 << len(item)) - 1, 1 << (len(item) - 1)
    up, down, distance = full, 0, len(item)
    best, end = distance, 0
    for k, w in enumerate(passage.tolist()):
        match = masks.get(w, 0)
        diagonal = (((match & up) + up) ^ up) | match | down
        right, left = down | ~(diagonal | up) & full, up & diagonal
        distance += bool(right & last) - bool(left & last)
        right, left = right << 1 & full, left << 1 & full
        up, down = left | ~(diagonal | right) & full, right & diagonal
        if distance < best:
            best, end = distance, k + 1
    return best, end


class Benchmark:
    """Items by the keys of their word runs, for each run length in use."""

    def __init__(self, ids: list[int], texts: list[str | None], max_share: float):
        self.ids = ids
        words, bounds = words_of(pa.array(texts, pa.string()))
        self.items = [words[a:b] for a, b in zip(bounds, bounds[1:])]
        lengths = np.diff(bounds)
        self.most = (max_share * lengths).astype(np.int64)
        sizes = np.where(lengths > 0, np.maximum(lengths // (self.most + 1), 1), 0)
        self.shared = np.maximum(lengths + 1 - sizes * (self.most + 1), 1)
        # The longest passage that can hold an item.
        self.reach = int((lengths + self.most).max(initial=0))
        self.tables = []
        for size in np.unique(sizes[sizes > 0]).tolist():
            own = np.flatnonzero(sizes == size)
            count = lengths[own] - size + 1
            item = np.repeat(own, count)
            shift = np.arange(len(item)) - np.repeat(np.cumsum(count) - count, count)
            keys = run_keys(words, size)[bounds[item] + shift]
            order = np.argsort(keys, kind="stable")
            known = np.zeros(1 << FILTER_BITS, bool)
            known[keys >> np.uint64(64 - FILTER_BITS)] = True
            self.tables.append((size, known, keys[order], item[order], shift[order]))

    def candidates(self, words: np.ndarray, bounds: np.ndarray) -> np.ndarray:
        """Distinct (text, item, first, last): where in ``words`` an item may begin, by the runs it shares."""
        found = [np.zeros((0, 4), np.int64)]
        for begin in range(0, len(words), WORDS_AT_ONCE):
            part = words[begin:begin + WORDS_AT_ONCE + self.reach]
            for size, known, keys, item, shift in self.tables:
                own = run_keys(part, size)
                hit = np.flatnonzero(known[own >> np.uint64(64 - FILTER_BITS)])
                first, last = np.searchsorted(keys, own[hit]), np.searchsorted(keys, own[hit], side="right")
                at = np.repeat(first - np.cumsum(last - first) + (last - first), last - first)
                at += np.arange(len(at))
                start = np.repeat(hit, last - first) + begin
                text = np.searchsorted(bounds, start, side="right") - 1
                rows = np.stack([text, item[at], start - shift[at]], axis=1)[start + size <= bounds[text + 1]]
                rows = rows[np.lexsort(rows.T[::-1])]
                # Enough runs must lie within the shift that the edits allow.
                end = np.arange(len(rows)) + self.shared[rows[:, 1]] - 1
                near = np.flatnonzero(end < len(rows))
                one, other = rows[near], rows[end[near]]
                near = (one[:, :2] == other[:, :2]).all(1) & (other[:, 2] - one[:, 2] <= self.most[one[:, 1]])
                found.append(np.column_stack([one, other[:, 2]])[near])
        return np.unique(np.concatenate(found), axis=0)

    def search(self, texts: pa.Array) -> list[tuple[int, int, int, int, int]]:
        """(text, item, distance, first word, end word) of each item's best passage in each text that holds it."""
        words, bounds = words_of(texts)
        best: dict[tuple[int, int], tuple[int, int, int]] = {}
        for text, item, place, last in self.candidates(words, bounds).tolist():
            if best.get((text, item), (1,))[0] == 0:
                continue
            own = self.items[item]
            most = int(self.most[item])
            begin = max(int(bounds[text]), last - most)
            passage = words[begin:min(int(bounds[text + 1]), place + len(own) + most)]
            distance, end = best_match(own, passage)
            if distance <= most:
                # The same search backwards from the end finds where the passage begins.
                _, back = best_match(own[::-1], passage[:end][::-1])
                first = begin + end - back - int(bounds[text])
                best[text, item] = min(best.get((text, item), (distance, first, first + back)),
                                       (distance, first, first + back))
        return [(text, self.ids[item], *match) for (text, item), match in best.items()]


def leaked_items(docs: DataFrame, benchmark: DataFrame, max_share: float = 0.2, id_col: str = "doc_id",
                 text_col: str = "text", item_col: str = "item_id", item_text_col: str = "text") -> DataFrame:
    """(doc_id, item_id, distance, first_word, end_word): each benchmark item found in each document.

    ``max_share`` is the share of an item's words that may be edited.  Words are
    counted from 0 without those that have no letter or digit.  Null or empty
    texts hold nothing and are found nowhere; repeated rows are reported again.
    """
    items = benchmark.select(F.col(item_col).cast("long").alias("item_id"), F.col(item_text_col).alias("text"))
    rows = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text"))
    passes = max(1, -(-items.count() // ITEMS_AT_ONCE))
    found = None
    for number in range(passes):
        part = items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(passes)) == number).toArrow().to_pydict()
        index = Benchmark(part["item_id"], part["text"], max_share)

        def run(batches, index=index):
            for batch in text_slices(batches, "text"):
                ids = batch.column("doc_id").to_pylist()
                matches = [(ids[m[0]], *m[1:]) for m in index.search(batch.column("text"))]
                names = ["doc_id", "item_id", "distance", "first_word", "end_word"]
                yield pa.RecordBatch.from_arrays(
                    [pa.array([m[i] for m in matches], pa.int64()) for i in range(5)], names)

        here = rows.mapInArrow(run, "doc_id long, item_id long, distance long, first_word long, end_word long")
        found = here if found is None else found.union(here)
    return found
