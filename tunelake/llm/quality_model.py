"""A quality classifier: support vectors over n-grams scaled by how they speak for a class.

Each text becomes the set of its byte n-grams and a few signs of repeated words.  An n-gram is
weighted by the log ratio of its frequency in good and in bad texts (naive Bayes), and a linear classifier with hinge loss is fitted to the weighted indicators by dual coordinate
descent, one example at a time.  A logistic curve fitted to examples left out of the descent
turns margins into scores.

The fit sees a bounded sample of labelled documents; scoring reads every whole text.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tunelake.llm.rows import DOCUMENT, id_column, raw_texts, slices

#: Labelled documents of each class used for the fit, at most.
SAMPLE = 1500
BUCKETS = 1 << 16


def features(text: bytes) -> np.ndarray:
    """The buckets of a text's distinct n-grams (1 to 3 bytes) and repeated words."""
    seen = np.zeros(BUCKETS, bool)
    codes = np.frombuffer(text, np.uint8).astype(np.uint32)
    if len(codes):
        seen[codes] = True
        pairs = codes[:-1] << 8 | codes[1:]
        seen[pairs * np.uint32(2654435761) >> 16] = True
        seen[(pairs[:-1] << 8 | codes[2:]) * np.uint32(2246822519) >> 16] = True
        words = text.split()
        twice = sum(a == b for a, b in zip(words, words[1:]))
        for share in (20, 5, 2):  # one word in so many repeats the word before
            seen[BUCKETS - share] = twice * share > len(words)
    return np.flatnonzero(seen)


@dataclass
class Model:
    """A weight per bucket, a bias, and the curve from margin to score."""

    weights: np.ndarray
    bias: float
    slope: float = 1.0
    shift: float = 0.0

    def margin(self, buckets: np.ndarray) -> float:
        return float(self.weights[buckets].sum() / max(len(buckets), 1) ** 0.5 + self.bias)

    def score(self, text: bytes) -> float:
        """Between 0 and 1; higher is better.  An empty text is judged by the bias alone."""
        return float(1 / (1 + np.exp(-np.clip(self.slope * self.margin(features(text)) + self.shift, -30, 30))))


def fit(rows: list[np.ndarray], good: list[bool], rounds: int = 12, cost: float = 1.0) -> Model:
    """Fit the model to the features of labelled texts; one in five is kept for the score curve.

    With one class only, every text scores as that class.
    """
    if len(set(good)) < 2:
        return Model(np.zeros(BUCKETS), 4.0 if all(good) else -4.0)
    signs = np.where(good, 1.0, -1.0)
    train = np.arange(len(rows)) % 5 > 0
    counts = {s: np.ones(BUCKETS) for s in (1.0, -1.0)}
    for i in np.flatnonzero(train):
        counts[signs[i]][rows[i]] += 1
    ratio = np.log(counts[1.0] / counts[1.0].sum()) - np.log(counts[-1.0] / counts[-1.0].sum())

    # Minimise |w|^2 / 2 + cost * hinge over weighted indicators, each text scaled by its length.
    scaled = [ratio[r] / max(len(r), 1) ** 0.5 for r in rows]
    squares = [float(x @ x) + 1.0 for x in scaled]
    share = {s: cost * len(rows) / 2 / max((signs == s).sum(), 1) for s in (1.0, -1.0)}
    weights, bias, dual = np.zeros(BUCKETS), 0.0, np.zeros(len(rows))
    order = np.random.default_rng(7)
    for _ in range(rounds):
        for i in order.permutation(np.flatnonzero(train)):
            slack = signs[i] * (weights[rows[i]] @ scaled[i] + bias) - 1
            new = min(max(dual[i] - slack / squares[i], 0.0), share[signs[i]])
            if new != dual[i]:
                step = (new - dual[i]) * signs[i]
                weights[rows[i]] += step * scaled[i]
                bias += step
                dual[i] = new
    model = Model(weights * ratio, bias)

    # Newton's method for the logistic curve over the texts left out.
    out = np.flatnonzero(~train)
    margins = np.array([model.margin(rows[i]) for i in out])
    target = np.where(signs[out] > 0, 0.98, 0.02)
    line = np.array([1.0, 0.0])
    design = np.stack([margins, np.ones(len(out))], axis=1)
    for _ in range(30):
        p = 1 / (1 + np.exp(-np.clip(design @ line, -30, 30)))
        curve = (design * (p * (1 - p))[:, None]).T @ design + 1e-3 * np.eye(2)
        line -= np.clip(np.linalg.solve(curve, design.T @ (p - target) + 1e-3 * (line - [1.0, 0.0])), -1, 1)
    model.slope, model.shift = max(float(line[0]), 0.1), float(line[1])
    return model


def train(docs: DataFrame, labels: DataFrame, sample: int = SAMPLE) -> Model:
    """Fit to at most ``sample`` documents of each class of ``labels`` (doc_id, quality), chosen by hash."""
    usable = labels.where("doc_id is not null and quality in (0, 1)").select("doc_id", "quality").distinct()
    chosen = [usable.where(f"quality = {q}").orderBy(F.xxhash64("doc_id"), "doc_id").limit(sample) for q in (0, 1)]
    picked = F.broadcast(chosen[0].union(chosen[1]))  # at most two samples of ids
    texts = docs.select("doc_id", F.coalesce("text", F.lit("")).cast("binary").alias("text")).join(picked, "doc_id")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            found = [features(t) for t in batch.column("text").to_pylist()]
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), batch.column("quality"), pa.array(found, pa.list_(pa.int32()))], ["doc_id", "quality", "buckets"]
            )

    rows = texts.select("doc_id", F.col("quality").cast("int").alias("quality"), "text").mapInArrow(
        run, f"doc_id {dict(docs.dtypes)['doc_id']}, quality int, buckets array<int>"
    )
    rows = sorted(rows.toPandas().itertuples(), key=lambda r: (r.doc_id * 2654435761 % 2**32, r.doc_id, r.quality, tuple(r.buckets[:50])))
    return fit([np.asarray(r.buckets, np.int64) for r in rows], [r.quality == 1 for r in rows])


def score_documents(docs: DataFrame, model: Model) -> DataFrame:
    """``_id``, ``_key``, ``doc_id`` and ``score`` of every row; null texts score as empty ones."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            scores = [shared.value.score(t) for t in batch.column("text").to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column("_id"), batch.column("_key"), pa.array(scores, pa.float64())], [*DOCUMENT, "score"])

    return raw_texts(docs).mapInArrow(run, "_id bigint, _key bigint, score double").select(*DOCUMENT, id_column(), "score")
