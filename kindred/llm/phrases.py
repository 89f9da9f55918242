"""Phrase collocations: runs of words that come together more often than their parts would.

Texts are cut into pieces at punctuation and line breaks, and pieces into words; a phrase
lies within one piece.  Counting every run of words as text would shuffle several times the
corpus, so runs are counted by fingerprint, and text is written out for frequent ones only:

1. **Fingerprints.**  A word's fingerprint comes from a Rabin-Karp prefix polynomial over
   its bytes, that of a run of words from one over the fingerprints of its words; each is
   the difference of two prefixes.  numpy computes them for a whole batch of texts at once.
2. **Frequent runs.**  A run can only be frequent if its words are, and a longer one only if
   its pairs of words are.  So words are counted first, then pairs of frequent words, then
   runs of frequent pairs.  What is frequent is kept as a bit map of fixed size.  Two fingerprints may share a bit,
   and two runs a fingerprint; either lets a rare run through but never drops one.
3. **Texts.**  Runs that pass are grouped in each batch by fingerprint and point at their first
   occurrence.  Each other occurrence is compared with the text there, and set apart if it
   differs.  Only then the text is written out, and exact counts are added up by text.

Scores, containment and ranks are joins and windows over the frequent phrases.
"""

from __future__ import annotations

import zlib

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from kindred._worker import ship_by_value
from kindred.llm.worker import text_slices
from kindred.session import stored

ship_by_value(__name__)

LONGEST = 4
# Bits of the map of frequent fingerprints, whatever the corpus holds; it is 16 MB.
MAP_BITS = 27
# Leading bits, in whole bytes, that fingerprints are counted by; more would only be shuffled for little.
COUNTED_BITS = 40
# Text that one batch holds; its arrays take about forty times as much.
BATCH_BYTES = 1 << 20
# Fingerprints that a task counts before it hands them on.
HELD_PRINTS = 2_500_000
# Text whose fingerprints are added up in one task.
BUCKET_BYTES = 8 << 20
UNKNOWN = "und"
# Odd multipliers of the polynomials over bytes and over words, and their inverses modulo 2^64.
BYTE_BASE, WORD_BASE = 0x9E3779B97F4A7C15, 0xD1342543DE82EF95
BYTE_BACK, WORD_BACK = pow(BYTE_BASE, -1, 1 << 64), pow(WORD_BASE, -1, 1 << 64)

LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32
SPACE, BREAK = 1, 2
KINDS = np.zeros(256, np.uint8)
KINDS[list(b" \t")] = SPACE
KINDS[list(b".,;:!?\n\v\f\r")] = BREAK


def mix(x: np.ndarray) -> np.ndarray:
    """Spreads every bit of a 64-bit number over all others, one to one."""
    x = (x ^ x >> np.uint64(32)) * np.uint64(0xD6E8FEB86659FD93)
    x = (x ^ x >> np.uint64(32)) * np.uint64(0xD6E8FEB86659FD93)
    return x ^ x >> np.uint64(32)


def powers(base: int, count: int) -> np.ndarray:
    out = np.full(count, base, np.uint64)
    out[:1] = 1
    return np.cumprod(out, dtype=np.uint64)


class Words:
    """The words of a batch of texts, with the fingerprint of any run of them."""

    def __init__(self, texts: pa.Array, langs: pa.Array):
        texts = pc.fill_null(texts, "").cast(pa.large_string())
        ends = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset:texts.offset + len(texts) + 1]
        raw = np.frombuffer(texts.buffers()[2] or b"", np.uint8)[ends[0]:ends[-1]]
        ends = ends - ends[0]
        # A line break after each text, so that none runs into the next.
        self.bytes = LOWER[np.insert(raw, ends[1:], 10)]
        text_ends = ends[1:] + np.arange(1, len(texts) + 1)
        kinds = KINDS[self.bytes]
        inside = np.concatenate([[False], kinds == 0, [False]])
        edges = np.flatnonzero(inside[1:] != inside[:-1])
        self.start, self.end = edges[::2], edges[1::2]
        self.text = np.searchsorted(text_ends, self.start, "right")
        breaks = np.append(0, np.cumsum(kinds == BREAK))
        piece = breaks[self.start]
        n = len(self.start)
        # The words left in the piece, each word included, up to the longest phrase.
        self.left = np.ones(n, np.int64)
        for size in range(1, LONGEST):
            self.left[:n - size][piece[size:] == piece[:n - size]] += 1
        langs = pc.fill_null(langs, UNKNOWN).dictionary_encode()
        self.langs = langs.dictionary
        self.lang = langs.indices.to_numpy()[self.text] if len(texts) else np.zeros(0, np.int64)
        seeds = np.array([zlib.crc32(name.encode()) for name in self.langs.to_pylist()], np.uint64)

        sums = self._prefixes(self.bytes.astype(np.uint64) + np.uint64(1), BYTE_BACK)
        words = (sums[self.end] - sums[self.start]) * powers(BYTE_BASE, len(sums))[self.start]
        self.sums = self._prefixes(mix(words ^ mix(seeds)[self.lang]), WORD_BACK)
        self.powers = powers(WORD_BASE, len(self.sums))

    @staticmethod
    def _prefixes(values: np.ndarray, back: int) -> np.ndarray:
        return np.append(np.uint64(0), np.cumsum(values * powers(back, len(values)), dtype=np.uint64))

    def runs(self, size: int) -> np.ndarray:
        """Where runs of ``size`` words within a piece begin."""
        return np.flatnonzero(self.left >= size)

    def fingerprints(self, at: np.ndarray, size: int) -> np.ndarray:
        """Fingerprints of the runs of ``size`` words from each of ``at``; the language counts as well."""
        return mix((self.sums[at + size] - self.sums[at]) * self.powers[at] + np.uint64(size))

    def phrases(self, at: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
        """The bytes of runs, single spaces between words, and where each one ends."""
        starts, ends = (x[at[:, None] + np.arange(size)].ravel() for x in (self.start, self.end))
        lengths = ends - starts + 1
        stops = np.cumsum(lengths)
        out = self.bytes[np.repeat(starts - (stops - lengths), lengths) + np.arange(stops[-1] if len(stops) else 0)]
        out[stops - 1] = 32
        return out, stops[size - 1::size]

    def texts(self, at: np.ndarray, size: int) -> tuple[pa.Array, np.ndarray, np.ndarray]:
        """(text, first occurrence, uses) of each different run among those that begin at ``at``."""
        order = np.argsort(self.fingerprints(at, size), kind="stable")
        at = at[order]
        prints = self.fingerprints(at, size)
        found = []
        while len(at):
            heads = np.flatnonzero(np.append(True, prints[1:] != prints[:-1]))
            group = np.repeat(np.arange(len(heads)), np.diff(np.append(heads, len(at))))
            same = self._equal(at, at[heads][group], size)
            found.append((at[heads], np.bincount(group[same], minlength=len(heads))))
            at, prints = at[~same], prints[~same]
        first, uses = (np.concatenate(x) for x in zip(*found)) if found else [np.zeros(0, np.int64)] * 2
        out, stops = self.phrases(first, size)
        # The space after each phrase is no part of it.
        keep = np.ones(len(out), bool)
        keep[stops - 1] = False
        ends = np.append(0, stops - np.arange(1, len(stops) + 1)).astype(np.int64)
        text = pa.LargeStringArray.from_buffers(len(first), pa.py_buffer(ends), pa.py_buffer(out[keep]))
        return text, first, uses

    def _equal(self, left: np.ndarray, right: np.ndarray, size: int) -> np.ndarray:
        """Whether the runs at ``left`` and at ``right`` have the same language and words, byte for byte."""
        same = self.lang[left] == self.lang[right]
        for i in range(size):
            a, b = left + i, right + i
            lengths = self.end[a] - self.start[a]
            same &= lengths == self.end[b] - self.start[b]
            check = np.flatnonzero(same & (a != b))
            lengths = lengths[check]
            stops = np.cumsum(lengths)
            inner = np.arange(stops[-1] if len(stops) else 0) - np.repeat(stops - lengths, lengths)
            differs = self.bytes[np.repeat(self.start[a[check]], lengths) + inner] != \
                self.bytes[np.repeat(self.start[b[check]], lengths) + inner]
            same[check[np.add.reduceat(differs, stops - lengths, dtype=np.int64) > 0]] = False
        return same


def _packed(prints: np.ndarray, buckets: int) -> pa.RecordBatch:
    """Fingerprints with their uses, one row for each bucket of the fingerprints' range that has any."""
    different, uses = np.unique(prints >> np.uint64(64 - COUNTED_BITS), return_counts=True)
    edges = np.searchsorted(different, np.array([(i << COUNTED_BITS) // buckets for i in range(buckets)], np.uint64))
    filled = np.flatnonzero(np.diff(np.append(edges, len(different))))
    cuts, width = np.append(edges[filled], len(different)).astype(np.int32), COUNTED_BITS // 8
    raw = np.ascontiguousarray(different.astype("<u8").view(np.uint8).reshape(-1, 8)[:, :width])
    return pa.RecordBatch.from_pydict({
        "bucket": filled.astype(np.int32),
        "fps": pa.Array.from_buffers(pa.binary(), len(filled), [None, pa.py_buffer(cuts * width), pa.py_buffer(raw)]),
        "uses": pa.ListArray.from_arrays(pa.array(cuts), pa.array(uses.astype(np.int32)))})


def _frequent_map(packed: DataFrame, least: int) -> np.ndarray:
    """The bit map of the fingerprints that are used at least ``least`` times."""
    def add_up(table):
        uses = table.column("uses").combine_chunks().flatten().to_numpy()
        prints = np.zeros((len(uses), 8), np.uint8)
        prints[:, :COUNTED_BITS // 8] = np.frombuffer(b"".join(table.column("fps").to_pylist()), np.uint8).reshape(len(uses), -1)
        prints = prints.view("<u8").ravel()
        order = np.argsort(prints)
        prints = prints[order]
        heads = np.flatnonzero(np.append(True, prints[1:] != prints[:-1]))
        often = prints[heads][np.add.reduceat(uses[order], heads, dtype=np.int64) >= least]
        place = np.unique(often >> np.uint64(COUNTED_BITS - MAP_BITS))
        words, first = np.unique(place >> np.uint64(6), return_index=True)
        bits = np.bitwise_or.reduceat(np.uint64(1) << (place & np.uint64(63)), first) if len(first) else place
        return pa.table({"word": words.astype(np.int64), "bits": bits.view(np.int64)})

    words = packed.groupBy("bucket").applyInArrow(add_up, "word long, bits long").toArrow()
    out = np.zeros(1 << MAP_BITS - 6, np.int64)
    # Where one bucket ends inside a word of the map, the next one begins.
    np.bitwise_or.at(out, words.column("word").to_numpy(), words.column("bits").to_numpy())
    return out.view(np.uint64)


def _has(bits: np.ndarray, prints: np.ndarray) -> np.ndarray:
    place = prints >> np.uint64(64 - MAP_BITS)
    return bits[place >> np.uint64(6)] >> (place & np.uint64(63)) & np.uint64(1) > 0


def frequent_phrases(docs: DataFrame, least: int = 30, lang_col: str = "lang", text_col: str = "text") -> DataFrame:
    """(lang, words, phrase, uses): runs of one to four words used at least ``least`` times in a language.

    A row with ``words`` 0 counts all words of the language.  A null language counts as
    ``und``, a null text as empty, and repeated rows count repeatedly.
    """
    spark = docs.sparkSession
    rows = docs.select(F.col(lang_col).cast("string").alias("lang"), F.col(text_col).alias("text"))

    def batches_of(batches):
        for batch in text_slices(batches, "text", BATCH_BYTES):
            yield Words(batch.column("text"), batch.column("lang"))

    size = rows.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    buckets = -(-size // BUCKET_BYTES) + 1

    def frequent(prints_of):
        """Broadcasts the map of what ``prints_of`` finds in each batch and is frequent in all."""
        def run(batches):
            held, size = [], 0
            for found in batches_of(batches):
                held.append(prints_of(found))
                size += len(held[-1])
                if size >= HELD_PRINTS:
                    yield _packed(np.concatenate(held), buckets)
                    held, size = [], 0
            if held:
                yield _packed(np.concatenate(held), buckets)

        packed = rows.mapInArrow(run, "bucket int, fps binary, uses array<int>")
        return spark.sparkContext.broadcast(_frequent_map(packed, least))

    def pairs(found):
        """Where pairs of frequent words begin."""
        single, at = _has(words.value, found.fingerprints(found.runs(1), 1)), found.runs(2)
        return at[single[at] & single[at + 1]]

    def longer(found):
        """For each longer size, where runs of frequent pairs begin."""
        at = pairs(found)
        paired = np.zeros(len(found.start), bool)
        paired[at] = _has(twos.value, found.fingerprints(at, 2))
        for length in range(3, LONGEST + 1):
            at = found.runs(length)
            yield length, at[np.logical_and.reduce([paired[at + i] for i in range(length - 1)])]

    words = frequent(lambda found: found.fingerprints(found.runs(1), 1))
    twos = frequent(lambda found: found.fingerprints(pairs(found), 2))
    more = frequent(lambda found: np.concatenate([found.fingerprints(at, length) for length, at in longer(found)]))

    def texts(batches):
        for found in batches_of(batches):
            for lang, uses in enumerate(np.bincount(found.lang, minlength=len(found.langs)).tolist()):
                yield pa.RecordBatch.from_pydict({"lang": [found.langs[lang].as_py()], "words": pa.array([0], pa.int32()),
                                                  "phrase": [""], "uses": [uses]})
            for length, at, known in [(1, found.runs(1), words), (2, pairs(found), twos),
                                      *[(length, at, more) for length, at in longer(found)]]:
                text, first, uses = found.texts(at[_has(known.value, found.fingerprints(at, length))], length)
                yield pa.RecordBatch.from_pydict({
                    "lang": found.langs.take(pa.array(found.lang[first])), "words": np.full(len(first), length, np.int32),
                    "phrase": text.cast(pa.string()), "uses": uses.astype(np.int64)})

    counted = rows.mapInArrow(texts, "lang string, words int, phrase string, uses long") \
        .groupBy("lang", "words", "phrase").agg(F.sum("uses").alias("uses"))
    return stored(counted.where((F.col("words") == 0) | (F.col("uses") >= least)), "phrases")


def mine_collocations(docs: DataFrame, least: int = 30, most: int = 2000, lang_col: str = "lang",
                      text_col: str = "text") -> DataFrame:
    """(lang, rank, phrase, a, l, r, n, score): each language's ``most`` best phrases of two to four words.

    A phrase used ``a`` times is cut where its parts, used ``l`` and ``r`` times, hold
    together worst: its score is the smallest 2,000,000 a / (l + r), rounded down.  A
    phrase that occurs mostly inside one longer phrase is left out.  ``n`` counts the
    language's words.  Ties go to the more frequent, then to the first in byte order.
    """
    found = frequent_phrases(docs, least, lang_col, text_col)
    parts = found.where("words > 0").select("lang", "phrase", "uses")
    phrases = found.where("words > 1").withColumn("tokens", F.split("phrase", " "))

    def run(first, length):
        return F.array_join(F.slice("tokens", first, length), " ")

    cuts = phrases.select("lang", "phrase", "words", F.col("uses").alias("a"), "tokens",
                          F.explode(F.sequence(F.lit(1), F.col("words") - 1)).alias("k"))
    cuts = cuts.select("lang", "phrase", "a", "k", run(F.lit(1), F.col("k")).alias("head"),
                       run(F.col("k") + 1, F.col("words") - F.col("k")).alias("rest"))
    scored = (cuts.join(parts.select("lang", F.col("phrase").alias("head"), F.col("uses").alias("l")), ["lang", "head"])
              .join(parts.select("lang", F.col("phrase").alias("rest"), F.col("uses").alias("r")), ["lang", "rest"])
              .withColumn("score", F.expr("cast(floor(cast(a AS decimal(20, 0)) * 2000000 / (cast(l AS decimal(20, 0)) + r)) "
                                          "AS long)"))
              .groupBy("lang", "phrase", "a").agg(F.min(F.struct("score", "k", "l", "r")).alias("cut")))
    inner = F.explode(F.flatten(F.transform(F.sequence(F.lit(2), F.col("words") - 1), lambda length: F.transform(
        F.sequence(F.lit(1), F.col("words") - length + 1), lambda first: F.array_join(F.slice("tokens", first, length), " ")))))
    covered = (phrases.where("words > 2").select("lang", F.col("uses").alias("longer"), inner.alias("phrase"))
               .groupBy("lang", "phrase").agg(F.max("longer").alias("longer")))
    best = Window.partitionBy("lang").orderBy(F.desc("cut.score"), F.desc("a"), "phrase")
    kept = scored.join(covered, ["lang", "phrase"], "left").where(
        "longer IS NULL OR cast(longer AS decimal(20, 0)) * 100 < cast(a AS decimal(20, 0)) * 80")
    return (kept.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= most)
            .join(found.where("words = 0").select("lang", F.col("uses").alias("n")), "lang")
            .select("lang", "rank", "phrase", "a", "cut.l", "cut.r", "n", "cut.score"))
