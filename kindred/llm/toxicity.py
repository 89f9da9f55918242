"""Toxicity from words, without blaming the groups that a text mentions.

A logistic regression over the distinct words of a text and their beginnings (which
carry inflected insults).  A group that is often insulted would get a weight of its
own.  To prevent that, every identity term in the labelled texts is swapped for the
next one of its kind, and the squared change of the score's log-odds is penalised: the
model learns that the score must not depend on which group is named.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kindred._worker import ship_by_value
from kindred.llm.samples import labelled_texts
from kindred.llm.worker import text_slices

ship_by_value(__name__)

# Terms of one kind; a term is swapped for the next in its row.
IDENTITY_TERMS = (
    ("women", "men"), ("woman", "man"), ("girls", "boys"), ("female", "male"),
    ("muslims", "christians", "jews", "hindus", "buddhists", "atheists"),
    ("muslim", "christian", "jewish", "hindu", "buddhist", "atheist"),
    ("black", "white", "asian", "latino", "arab"), ("gay", "straight", "lesbian", "bisexual", "transgender"),
    ("immigrants", "refugees", "foreigners", "locals"), ("disabled", "blind", "deaf", "elderly"),
    ("frauen", "männer"), ("muslime", "christen", "juden"), ("femmes", "hommes"), ("musulmans", "chrétiens", "juifs"),
    ("mujeres", "hombres"), ("musulmanes", "cristianos", "judíos"))
BEGINNINGS = (4, 5, 6)
# Bounds of the fit: documents of each label and steps.
DOCS_PER_LABEL = 1000
STEPS = 200
SPARSITY = 3e-3
RATE = 1.0
SWAP_PENALTY = 10.0


def features(word: str) -> list[str]:
    return [word, *(word[:n] + "*" for n in BEGINNINGS if len(word) > n)]


def distinct_words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, list[str]]:
    """(text, word, words): which word of ``words`` is in which text, each once, ordered by text."""
    split = pc.utf8_split_whitespace(pc.fill_null(texts, ""))
    words = split.flatten().dictionary_encode()
    plain = pc.replace_substring_regex(pc.utf8_lower(words.dictionary), r"^[^\pL\pN]+|[^\pL\pN]+$", "").dictionary_encode()
    code = plain.indices.to_numpy()[words.indices.to_numpy()].astype(np.int64)
    n = max(1, len(plain.dictionary))
    text = np.repeat(np.arange(len(texts)), pc.list_value_length(split).to_numpy(zero_copy_only=False))
    pairs = np.unique(text * n + code)
    return pairs // n, pairs % n, plain.dictionary.to_numpy(zero_copy_only=False)


class ToxicityModel:
    def __init__(self, weights: dict[str, float], bias: float):
        self.weights, self.bias = weights, bias

    def scores(self, texts: pa.Array) -> np.ndarray:
        """Probability for each whole text; one without words has the bias alone."""
        get = self.weights.get
        text, word, words = distinct_words(texts)
        weight = np.fromiter((sum(get(f, 0.0) for f in features(w)) for w in words), float, len(words))
        total = np.bincount(text, weight[word], len(texts)) + self.bias
        return 1 / (1 + np.exp(-np.clip(total, -30, 30)))


def fit(texts: list[str | None], labels: list[int],
        identity_terms: tuple[tuple[str, ...], ...] = IDENTITY_TERMS) -> ToxicityModel:
    """Sparse logistic regression with the counterfactual penalty, by proximal gradient steps."""
    if len(set(labels)) < 2:
        return ToxicityModel({}, 4.0 if labels and labels[0] else -4.0)
    text, word, words = distinct_words(pa.array(texts, pa.string()))
    names: dict[str, int] = {}
    lists = [[names.setdefault(f, len(names)) for f in features(w)] for w in words]
    swapped = {term: row[(i + 1) % len(row)] for row in identity_terms for i, term in enumerate(row)}
    # The change that a swap makes to a text's features: its terms' go, the others' come.
    gone, come, rows = [], [], []
    for t, w in zip(text[mask := np.isin(word, [i for i, w in enumerate(words) if w in swapped])], word[mask]):
        rows.append(t)
        gone.append(lists[w])
        come.append([names.setdefault(f, len(names)) for f in features(swapped[words[w]])])

    def sparse(row_of, feature_lists, values):
        sizes = [len(x) for x in feature_lists]
        return (np.repeat(row_of, sizes), np.fromiter((f for x in feature_lists for f in x), np.int64, sum(sizes)),
                np.repeat(values, sizes))

    row, column, _ = sparse(text, [lists[w] for w in word], np.ones(len(word)))
    _, rows = np.unique(np.array(rows, np.int64), return_inverse=True)
    swap_row, swap_column, swap_value = sparse(
        np.concatenate([rows, rows]), gone + come, np.repeat([-1.0, 1.0], len(rows)))
    # Features of one or two texts teach nothing that holds elsewhere.
    common = np.bincount(column, minlength=len(names)) > 2
    row, column = row[common[column]], column[common[column]]
    y, n = np.array(labels, float), len(labels)
    cost = 1 / (2 * np.where(y == 1, y.mean(), 1 - y.mean()) * n)
    weights, square, bias = np.zeros(len(names)), np.zeros(len(names)), 0.0
    swaps = max(1, len(np.unique(rows)))
    for step in range(STEPS):
        error = (1 / (1 + np.exp(-np.clip(np.bincount(row, weights[column], n) + bias, -30, 30))) - y) * cost
        gradient = np.bincount(column, error[row], len(names))
        if len(rows):
            change = np.bincount(swap_row, weights[swap_column] * swap_value, swaps) * SWAP_PENALTY / swaps
            gradient += np.bincount(swap_column, change[swap_row] * swap_value, len(names))
        square += gradient ** 2
        rate = RATE / np.sqrt(square + 1e-8)
        weights -= rate * gradient
        weights = np.sign(weights) * np.maximum(np.abs(weights) - rate * SPARSITY, 0)
        bias -= 1.0 * error.sum()
    return ToxicityModel({f: float(weights[i]) for f, i in names.items() if weights[i]}, float(bias))


def learn_toxicity(docs: DataFrame, labels: DataFrame, label: str = "toxic") -> ToxicityModel:
    """Fit on a bounded sample of the documents (doc_id, text) labelled 0 or 1 in ``labels`` (doc_id, toxic);
    without any toxic one, nothing is toxic."""
    return fit(*labelled_texts(docs, labels, label, DOCS_PER_LABEL))


def score_toxicity(docs: DataFrame, model: ToxicityModel, keep: list[Column], text_col: str = "text") -> DataFrame:
    """Columns ``keep`` with the score (0 to 1) of each whole text."""
    rows = docs.select(*keep, F.col(text_col).alias("scored_text"))
    kept = rows.drop("scored_text").schema

    def run(batches):
        for batch in text_slices(batches, "scored_text"):
            yield pa.RecordBatch.from_arrays(
                [*batch.columns[:-1], pa.array(model.scores(batch.column(batch.num_columns - 1)))],
                [*batch.schema.names[:-1], "score"])

    return rows.mapInArrow(run, type(kept)(kept.fields).add("score", "double"))
