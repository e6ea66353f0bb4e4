"""Quality of whole documents by attention over their passages.

A document is a bag of passages and only the document has a label.  Every
passage is encoded, gated attention weighs the passages, and a logistic layer
scores the weighted sum.  The weights are learned from document labels alone.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, functions as F

from skyledger.llm.quality_rules import some_labels
from skyledger.llm.words import free_memory, slices

PASSAGE = 1000  # bytes, about
PAIRS = 512  # hashed pairs of neighbouring bytes
SHORT = 300  # bytes; passages of fewer say little, and their features stay small
WIDTH, GATE = 24, 12


def passages(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """A row of features per passage, and the number of passages of each text, 1 at least.

    Features are the square roots of the shares of hashed byte pairs, and how
    much the commonest of them repeat.
    """
    raw = [t.encode() + b" " for t in texts]
    sizes = np.fromiter(map(len, raw), np.int64, len(raw))
    counts = -(-sizes // PASSAGE)
    data = np.frombuffer(b"".join(raw) + b" ", np.uint8).astype(np.uint32)
    pair = ((data[:-1] * 256 + data[1:]) * np.uint32(2654435761)) >> np.uint32(23)
    inside = np.arange(sizes.sum()) - np.repeat(np.cumsum(sizes) - sizes, sizes)
    passage = np.repeat(np.cumsum(counts) - counts, sizes) + inside * np.repeat(counts, sizes) // np.repeat(sizes, sizes)
    n = int(counts.sum())
    table = np.bincount(passage * PAIRS + pair, minlength=n * PAIRS).reshape(n, PAIRS).astype(np.float32)
    table /= table.sum(1, keepdims=True) + SHORT
    return np.hstack((np.sqrt(table), 4 * np.sqrt((table * table).sum(1, keepdims=True)))), counts


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 0.5 * (1 + np.tanh(0.5 * x))


class AttentionModel:
    """Gated attention over encoded passages, fitted by gradient steps on whole documents."""

    def __init__(self, seed: int = 0):
        rng = np.random.default_rng(seed)
        draw = lambda *shape: (rng.normal(size=shape) / np.sqrt(shape[0])).astype(np.float32)
        self.weights = {"encode": draw(PAIRS + 1, WIDTH) * 4, "shift": np.zeros(WIDTH, np.float32), "value": draw(WIDTH, GATE),
                        "gate": draw(WIDTH, GATE), "attend": draw(GATE), "score": draw(WIDTH), "base": np.zeros(1, np.float32)}

    def _forward(self, x: np.ndarray, counts: np.ndarray) -> dict[str, np.ndarray]:
        w, first = self.weights, np.cumsum(counts) - counts
        hidden = np.tanh(x @ w["encode"] + w["shift"])
        value, gate = np.tanh(hidden @ w["value"]), _sigmoid(hidden @ w["gate"])
        raw = (value * gate) @ w["attend"]
        raw = np.exp(raw - np.repeat(np.maximum.reduceat(raw, first), counts))
        share = raw / np.repeat(np.add.reduceat(raw, first), counts)
        summed = np.add.reduceat(share[:, None] * hidden, first)
        return {"hidden": hidden, "value": value, "gate": gate, "share": share, "summed": summed,
                "score": _sigmoid(summed @ w["score"] + w["base"])}

    def scores(self, x: np.ndarray, counts: np.ndarray) -> np.ndarray:
        """The chance that each document is good."""
        return self._forward(x, counts)["score"].astype(np.float64)

    def _gradient(self, x: np.ndarray, counts: np.ndarray, y: np.ndarray) -> dict[str, np.ndarray]:
        w, f, first = self.weights, self._forward(x, counts), np.cumsum(counts) - counts
        error = ((f["score"] - y) / len(y)).astype(np.float32)
        to_sum = np.repeat(error[:, None] * w["score"], counts, axis=0)
        to_share = (f["hidden"] * to_sum).sum(1)
        to_raw = f["share"] * (to_share - np.repeat(np.add.reduceat(f["share"] * to_share, first), counts))
        to_both = to_raw[:, None] * w["attend"]
        to_value = to_both * f["gate"] * (1 - f["value"] ** 2)
        to_gate = to_both * f["value"] * f["gate"] * (1 - f["gate"])
        to_hidden = f["share"][:, None] * to_sum + to_value @ w["value"].T + to_gate @ w["gate"].T
        to_hidden *= 1 - f["hidden"] ** 2
        return {"encode": x.T @ to_hidden, "shift": to_hidden.sum(0), "value": f["hidden"].T @ to_value,
                "gate": f["hidden"].T @ to_gate, "attend": (f["value"] * f["gate"]).T @ to_raw,
                "score": f["summed"].T @ error, "base": error.sum(keepdims=True)}

    def fit(self, x: np.ndarray, counts: np.ndarray, y: np.ndarray, steps: int = 1200, batch: int = 256, rate: float = 0.01) -> None:
        """Adam over random batches of documents, with a rate that falls to zero."""
        rng, first = np.random.default_rng(1), np.cumsum(counts) - counts
        mean = {k: np.zeros_like(v) for k, v in self.weights.items()}
        spread = {k: np.zeros_like(v) for k, v in self.weights.items()}
        for step in range(1, steps + 1):
            docs = rng.integers(0, len(y), min(batch, len(y)))
            rows = np.concatenate([np.arange(first[d], first[d] + counts[d]) for d in docs])
            for k, g in self._gradient(x[rows], counts[docs], y[docs]).items():
                mean[k] += 0.1 * (g - mean[k])
                spread[k] += 0.01 * (g * g - spread[k])
                fair = (mean[k] / (1 - 0.9 ** step)) / (np.sqrt(spread[k] / (1 - 0.99 ** step)) + 1e-8)
                self.weights[k] -= rate * (1 - step / (steps + 1)) * (fair + 1e-3 * self.weights[k])


def learn(docs: DataFrame, labels: DataFrame, most: int = 8000) -> AttentionModel:
    """Fit a model on ``docs`` (doc_id, text) with ``labels`` (doc_id, quality: 1 good, 0 bad).

    At most ``most`` labelled documents are used, chosen by a hash of doc_id.
    Without labelled documents the model scores everything by its start weights.
    """
    some = some_labels(labels, most)

    @F.pandas_udf("features binary, passages int")
    def described(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for texts in batches:
            rows = [passages([t]) for t in texts.fillna("")]
            yield pd.DataFrame({"features": [x.astype("<f2").tobytes() for x, _ in rows], "passages": [int(n[0]) for _, n in rows]})

    table = (docs.select("doc_id", "text").join(F.broadcast(some), "doc_id")
             .select("doc_id", "quality", described("text").alias("d")).select("doc_id", "quality", "d.*").toPandas()
             .sort_values(["doc_id", "features"]))
    model = AttentionModel()
    if len(table):
        x = np.frombuffer(b"".join(table["features"]), "<f2").reshape(-1, PAIRS + 1).astype(np.float32)
        model.fit(x, table["passages"].to_numpy(), table["quality"].to_numpy(np.float32))
    return model


def score(text: Column, model: AttentionModel) -> Column:
    """The chance, 0 to 1, that a text is good; null counts as empty."""
    @F.pandas_udf("double")
    def scored(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for batch in batches:
            texts = batch.fillna("").tolist()
            yield pd.Series(np.concatenate([model.scores(*passages(texts[part])) for part in slices(texts, 500_000)] or [np.zeros(0)]))
            free_memory()

    return scored(text)
