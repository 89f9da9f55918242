"""Language identification with string kernels.

Two texts are as alike as the character n-grams of 1 to 3 letters they share: the
blended-spectrum presence kernel |A & B| / sqrt(|A| |B|) over their n-gram sets.  A
Nystroem approximation keeps the kernel to a bounded number of landmark texts, and a
one-versus-rest ridge regression in that space gives each language's score.

N-grams are made of real code points, so every script counts; what is no letter or mark
is one symbol.  Landmark n-grams and regression weights multiply out to one table (n-gram
by language), so scoring a text adds up its rows of that table.
"""

from __future__ import annotations

import unicodedata

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kindred._worker import ship_by_value
from kindred.llm.samples import labelled_sample
from kindred.llm.worker import remembered

ship_by_value(__name__)

UNDETERMINED = "und"
# Bounds of the fit: texts learned from and landmarks, for each language.
TEXTS_PER_LANGUAGE = 400
LANDMARKS_PER_LANGUAGE = 60
RIDGE = 1e-3
OTHER, MARK, LETTER = 0, 1, 2
# A code point takes 21 bits, so three of them fit one code.
SYMBOL_BITS = 21
CHARS_AT_ONCE = 1 << 20


def code_points(text: str) -> np.ndarray:
    return np.frombuffer(text.lower().encode("utf-32-le", "surrogatepass"), np.uint32)


def kinds() -> np.ndarray:
    """OTHER, MARK or LETTER for each code point."""
    def make():
        return np.array([{"L": LETTER, "M": MARK}.get(unicodedata.category(chr(c))[0], OTHER) for c in range(0x110000)], np.uint8)

    return remembered(("kinds of code points",), make)


def spectrum(text: str) -> np.ndarray:
    """Sorted codes of the distinct n-grams in the whole text; empty when it has no letter."""
    points, kind = code_points(text), kinds()
    codes, lettered = np.zeros(0, np.int64), False
    for at in range(0, len(points), CHARS_AT_ONCE):
        part = points[at:at + CHARS_AT_ONCE + 2]
        kinds_here = kind[part]
        lettered = lettered or bool((kinds_here == LETTER).any())
        # Code 1 stands for all that is no letter or mark; 0 is left for the missing places of shorter n-grams.
        one = np.where(kinds_here == OTHER, 1, part).astype(np.int64)
        two = one[:-1] << SYMBOL_BITS | one[1:]
        three = two[:-1] << SYMBOL_BITS | one[2:]
        codes = np.unique(np.concatenate([codes, np.unique(one), np.unique(two), np.unique(three)]))
    return codes if lettered else codes[:0]


class LanguageModel:
    """Scores for each language in ``languages``; fitted by :func:`fit`."""

    def __init__(self, languages: list[str], known: np.ndarray, weights: np.ndarray):
        self.languages, self.known, self.weights = languages, known, weights

    def predict(self, texts: list[str | None]) -> tuple[list[str], np.ndarray]:
        """(language, score from 0 to 1) of each text; ``und`` and 0 for one that is null or has no letter."""
        sets = [spectrum(t or "") for t in texts]
        sizes = np.array([len(s) for s in sets])
        some = np.flatnonzero(sizes)
        names, scores = [UNDETERMINED] * len(texts), np.zeros(len(texts))
        if len(some) and self.languages:
            values = np.stack([self.weights[places(self.known, sets[i])].sum(0) for i in some]) / np.sqrt(sizes[some])[:, None]
            best = values.argmax(1)
            scores[some] = values[np.arange(len(some)), best].clip(0, 1)
            for i, b in zip(some, best):
                names[i] = self.languages[b]
        return names, scores


def places(known: np.ndarray, codes: np.ndarray) -> np.ndarray:
    """Where in ``known`` those of the codes lie that it has; both are sorted."""
    at = np.searchsorted(known, codes).clip(0, len(known) - 1)
    return at[known[at] == codes]


def fit(texts: list[str], labels: list[str]) -> LanguageModel:
    """Nystroem kernel ridge regression on texts with known languages."""
    pairs = [(s, y) for s, y in ((spectrum(t), y) for t, y in zip(texts, labels)) if len(s)]
    languages = sorted({y for _, y in pairs})
    if not languages:
        return LanguageModel([], np.zeros(0, np.int64), np.zeros((0, 0), np.float32))
    taken = dict.fromkeys(languages, 0)
    marks = []
    for s, y in pairs:
        if taken[y] < LANDMARKS_PER_LANGUAGE:
            taken[y] += 1
            marks.append(s)
    # Only n-grams of the landmarks count in the kernel.  Those of one landmark are mostly
    # missing in others, so each n-gram has the list of its landmarks: owner[first[i]:first[i + 1]].
    codes = np.concatenate(marks)
    owner = np.repeat(np.arange(len(marks)), [len(s) for s in marks])[np.argsort(codes, kind="stable")]
    known, count = np.unique(codes, return_counts=True)
    first = np.cumsum(count) - count
    scale = 1 / np.sqrt([len(s) for s in marks])

    def kernel_row(s: np.ndarray) -> np.ndarray:
        at = places(known, s)
        listed = np.repeat(first[at] - np.cumsum(count[at]) + count[at], count[at]) + np.arange(count[at].sum())
        return np.bincount(owner[listed], minlength=len(marks)) * scale / np.sqrt(len(s))

    kernel, among = np.stack([kernel_row(s) for s, _ in pairs]), np.stack([kernel_row(s) for s in marks])
    targets = np.array([[y == name for name in languages] for _, y in pairs], float)
    # Each language weighs the same, however many texts it has.
    weight = 1 / np.array([sum(y == other for _, other in pairs) for _, y in pairs])[:, None]
    # Ridge regression in the Nystroem space: its penalty is the kernel among the landmarks.
    inner = kernel.T @ (weight * kernel) + RIDGE * (among + 1e-6 * np.eye(len(marks)))
    solution = np.linalg.lstsq(inner, kernel.T @ (weight * targets), rcond=None)[0]
    weights = np.empty((len(known), len(languages)), np.float32)
    for i in range(len(languages)):
        weights[:, i] = np.add.reduceat((solution[:, i] * scale)[owner], first)
    return LanguageModel(languages, known, weights)


def learn_languages(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                    lang_col: str = "lang") -> LanguageModel:
    """Fit on a bounded sample of the rows that have a text and a language."""
    rows = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text"), F.col(lang_col).alias("lang"))
    sample = labelled_sample(rows.where("text is not null"), "lang", "doc_id", TEXTS_PER_LANGUAGE)
    found = sample.select("text", "lang").toArrow().to_pydict()
    return fit(found["text"], found["lang"])


def identify(docs: DataFrame, model: LanguageModel, keep: list[Column], text_col: str = "text") -> DataFrame:
    """Columns ``keep`` with lang_pred and score of each whole text."""
    rows = docs.select(*keep, F.col(text_col).alias("scored_text"))
    kept = rows.drop("scored_text").schema

    def run(batches):
        for batch in batches:
            for at in range(0, batch.num_rows, 256):
                part = batch.slice(at, 256)
                names, scores = model.predict(part.column(part.num_columns - 1).to_pylist())
                yield pa.RecordBatch.from_arrays([*part.columns[:-1], pa.array(names, pa.string()), pa.array(scores)],
                                                 [*part.schema.names[:-1], "lang_pred", "score"])

    return rows.mapInArrow(run, type(kept)(kept.fields).add("lang_pred", "string").add("score", "double"))
