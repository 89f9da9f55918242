"""Text quality from raw bytes: a small convolutional network in numpy.

Learned filters read ``WIDTH`` bytes at a time, every ``STRIDE`` bytes, over the whole
document.  Each filter's strongest answer within a chunk describes the chunk; chunks
are two blocks long and start at every block, so they overlap and nothing is left
out.  A hidden layer judges each chunk, its strongest answers over all chunks describe
the document, and a logistic unit combines them into one probability.

Bytes enter as one-hot symbols, so a filter is a table of one weight for each place
and byte, and applying it is a sum of lookups.  Training follows only the maxima back.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kindred._worker import ship_by_value
from kindred.llm.samples import labelled_texts

ship_by_value(__name__)

WIDTH, STRIDE, FILTERS, HIDDEN = 6, 3, 24, 16
BLOCK = 64  # filter positions in half a chunk
# Bounds of the fit: documents of each label, passes over them, and documents a step.
DOCS_PER_LABEL = 1000
PASSES = 9
STEP_DOCS = 16
POSITIONS_AT_ONCE = 1 << 16


class ByteNetwork:
    def __init__(self, seed: int = 0):
        random = np.random.default_rng(seed)
        self.weights = {
            "filters": random.normal(0, 0.3, (WIDTH, 256, FILTERS)), "filter_bias": np.zeros(FILTERS),
            "hidden": random.normal(0, 0.3, (FILTERS, HIDDEN)), "hidden_bias": np.zeros(HIDDEN),
            "out": random.normal(0, 0.3, HIDDEN), "out_bias": np.zeros(1)}
        self.weights = {k: v.astype(np.float32) for k, v in self.weights.items()}

    def _blocks(self, data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Largest answer of each filter in each block, and the position it came from."""
        w, positions = self.weights, len(data) // STRIDE - 1
        most, at = [], []
        for begin in range(0, positions, POSITIONS_AT_ONCE):
            n = min(POSITIONS_AT_ONCE, positions - begin)
            answers = w["filters"][0][data[begin * STRIDE:][:n * STRIDE:STRIDE]]
            for k in range(1, WIDTH):
                answers += w["filters"][k][data[begin * STRIDE + k:][:n * STRIDE:STRIDE]]
            answers = answers.reshape(-1, BLOCK, FILTERS)
            top = answers.argmax(1)
            most.append(np.take_along_axis(answers, top[:, None], 1)[:, 0])
            at.append(top + begin + np.arange(len(top))[:, None] * BLOCK)
        return np.concatenate(most), np.concatenate(at)

    def forward(self, text: str | None) -> tuple[float, tuple]:
        """(probability, what training needs) of a whole text; a null text counts as empty."""
        w = self.weights
        raw = (text or "").encode("utf-8", "surrogatepass")
        # Filled up with zero bytes to whole blocks, one chunk at least.
        blocks = max(2, -(-len(raw) // (STRIDE * BLOCK)))
        data = np.zeros(STRIDE * (blocks * BLOCK + 1), np.uint8)
        data[:len(raw)] = np.frombuffer(raw, np.uint8)
        most, at = self._blocks(data)
        later = most[1:] > most[:-1]
        chunks = np.maximum(np.where(later, most[1:], most[:-1]) + w["filter_bias"], 0)
        judged = np.maximum(chunks @ w["hidden"] + w["hidden_bias"], 0)
        chosen = judged.argmax(0)
        document = judged[chosen, np.arange(HIDDEN)]
        score = 1 / (1 + np.exp(-np.clip(document @ w["out"] + w["out_bias"][0], -30, 30)))
        return float(score), (data, at, later, chunks, chosen, document)

    def gradients(self, kept: tuple, error: float, into: dict[str, np.ndarray]) -> None:
        """Add the gradient of one document's log loss."""
        w, (data, at, later, chunks, chosen, document) = self.weights, kept
        into["out"] += error * document
        into["out_bias"] += error
        back = error * w["out"] * (document > 0)
        into["hidden_bias"] += back
        into["hidden"] += chunks[chosen].T * back
        back = (w["hidden"] * back).T * (chunks[chosen] > 0)
        into["filter_bias"] += back.sum(0)
        unit, column = np.nonzero(back)
        block = chosen[unit] + later[chosen[unit], column]
        begin = at[block, column] * STRIDE
        for k in range(WIDTH):
            np.add.at(into["filters"][k], (data[begin + k], column), back[unit, column])


def fit(texts: list[str | None], labels: list[int], seed: int = 0) -> ByteNetwork:
    """Train with Adam on log loss; both labels weigh the same whatever their numbers."""
    network, random = ByteNetwork(seed), np.random.default_rng(seed)
    w = network.weights
    mean, square = ({k: np.zeros_like(v) for k, v in w.items()} for _ in range(2))
    share = np.bincount(labels, minlength=2) / max(1, len(labels))
    step = 0
    for turn in range(PASSES):
        order = random.permutation(len(texts))
        for at in range(0, len(order), STEP_DOCS):
            total = {k: np.zeros_like(v) for k, v in w.items()}
            for i in order[at:at + STEP_DOCS]:
                score, kept = network.forward(texts[i])
                network.gradients(kept, (score - labels[i]) / (2 * share[labels[i]] * STEP_DOCS), total)
            step += 1
            rate = 0.01 * (1 - turn / PASSES)
            for k in w:
                mean[k] += 0.1 * (total[k] - mean[k])
                square[k] += 0.01 * (total[k] ** 2 - square[k])
                w[k] -= rate * (mean[k] / (1 - 0.9 ** step)) / (np.sqrt(square[k] / (1 - 0.99 ** step)) + 1e-6)
    return network


def learn_quality(docs: DataFrame, labels: DataFrame, label: str = "quality") -> ByteNetwork:
    """Fit on a bounded sample of the documents (doc_id, text) labelled 0 or 1 in ``labels`` (doc_id, quality);
    without any, the scores say nothing."""
    return fit(*labelled_texts(docs, labels, label, DOCS_PER_LABEL))


def score_quality(docs: DataFrame, network: ByteNetwork, keep: list[Column], text_col: str = "text") -> DataFrame:
    """Columns ``keep`` with the score (0 to 1) of each whole text."""
    rows = docs.select(*keep, F.col(text_col).alias("scored_text"))
    kept = rows.drop("scored_text").schema

    def run(batches):
        for batch in batches:
            scores = [network.forward(t.as_py())[0] for t in batch.column(batch.num_columns - 1)]
            yield pa.RecordBatch.from_arrays([*batch.columns[:-1], pa.array(scores, pa.float64())],
                                             [*batch.schema.names[:-1], "score"])

    return rows.mapInArrow(run, type(kept)(kept.fields).add("score", "double"))
