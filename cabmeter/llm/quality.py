"""Document quality by a generalised additive model with pairwise interactions.

Boosting goes round the features in turn: a shallow tree on the bins of one
feature takes a small step towards what the others leave unexplained. The trees
of a feature add up to one lookup table. Afterwards the pairs of features that
explain most of the rest get tables of two dimensions in the same way. A score
is a sum of table entries, looked up for a whole batch at once.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cabmeter.llm.batches import as_bytes, stored, text_slices

SAMPLE = 20_000
BINS, COARSE = 32, 8
ROUNDS, PAIRS, RATE = 120, 6, 0.1
CALM = set(b".,;:'\"-()?")
FEATURES = [
    "log words", "word length", "capitals", "digits", "exclamation marks", "bars", "other marks", "plain marks",
    "non-ASCII", "white space", "distinct words", "distinct lines", "words in a line", "lines with an end mark",
]
GROUPS = np.stack(
    [
        [chr(b).isupper() and b < 128 for b in range(256)],
        [48 <= b < 58 for b in range(256)],
        [b == ord("!") for b in range(256)],
        [b == ord("|") for b in range(256)],
        [33 <= b < 127 and not chr(b).isalnum() and b not in CALM and b not in b"!|" for b in range(256)],
        [b in CALM for b in range(256)],
        [b >= 128 for b in range(256)],
        [b == 32 or 9 <= b < 14 for b in range(256)],
    ],
    axis=1,
).astype(np.float64)


def features(text: bytes) -> list[float]:
    """The values of FEATURES for one text; all zero where it is empty."""
    if not text:
        return [0.0] * len(FEATURES)
    shares = np.bincount(np.frombuffer(text, np.uint8), minlength=256) @ GROUPS / len(text)
    words, lines = text.split(), text.splitlines()
    n = max(1, len(words))
    ended = sum(line.rstrip().endswith((b".", b"!", b"?", b":", b'"')) for line in lines)
    return [
        float(np.log1p(len(words))), len(text) * (1 - shares[7]) / n, *shares,
        len(set(words)) / n**0.8, len(set(lines)) / len(lines), n / len(lines), ended / len(lines),
    ]


def _step(gradient: np.ndarray, weight: np.ndarray) -> tuple[np.ndarray, float]:
    """Leaf value for each bin of the best tree with up to four leaves, and what it gains."""
    edges = [0, len(gradient)]
    total_g, total_w = np.append(0, np.cumsum(gradient)), np.append(0, np.cumsum(weight))

    def worth(a, b):
        return (total_g[b] - total_g[a]) ** 2 / (total_w[b] - total_w[a] + 1.0)

    for _ in range(3):
        gains = [(float((gain := worth(a, c := np.arange(a + 1, b)) + worth(c, b) - worth(a, b)).max()), int(c[gain.argmax()])) for a, b in zip(edges, edges[1:]) if b - a > 1]
        if not gains or max(gains)[0] <= 1e-9:
            break
        edges = sorted([*edges, max(gains)[1]])
    a, b = np.array(edges[:-1]), np.array(edges[1:])
    return np.repeat((total_g[b] - total_g[a]) / (total_w[b] - total_w[a] + 1.0), b - a), float(worth(a, b).sum())


def _corner(gradient: np.ndarray, weight: np.ndarray) -> tuple[np.ndarray, float]:
    """The same for a pair of features: one cut in each gives four leaves."""
    g, w = (np.pad(x.cumsum(0).cumsum(1), ((1, 0), (1, 0))) for x in (gradient, weight))
    size = len(gradient)
    i, j = np.meshgrid(np.arange(1, size), np.arange(1, size), indexing="ij")

    def parts(x):
        return x[i, j], x[i, -1] - x[i, j], x[-1, j] - x[i, j], x[-1, -1] - x[i, -1] - x[-1, j] + x[i, j]

    leaves = [(a, b + 1.0) for a, b in zip(parts(g), parts(w))]
    gain = sum(a**2 / b for a, b in leaves)
    at = np.unravel_index(gain.argmax(), gain.shape)
    values = np.array([a[at] / b[at] for a, b in leaves]).reshape(2, 2)
    cut = i[at], j[at]
    return np.repeat(np.repeat(values, [cut[0], size - cut[0]], 0), [cut[1], size - cut[1]], 1), float(gain[at])


class AdditiveModel:
    """Lookup tables learnt from rows of features and 0/1 labels."""

    def __init__(self, rows: np.ndarray, labels: np.ndarray):
        width = rows.shape[1]
        share = (labels.sum() + 0.5) / (len(labels) + 1)
        self.base = float(np.log(share / (1 - share)))
        self.cuts = [np.unique(np.quantile(rows[:, f], np.linspace(0, 1, BINS + 1)[1:-1])) if len(rows) else np.empty(0) for f in range(width)]
        self.tables = np.zeros((width, BINS))
        self.pairs: list[tuple[int, int]] = []
        self.pair_tables = np.zeros((PAIRS, COARSE, COARSE))
        if not 0 < labels.sum() < len(labels):
            return
        bins = self._bins(rows)
        logit = np.full(len(rows), self.base)

        def rest() -> tuple[np.ndarray, np.ndarray]:
            p = 1 / (1 + np.exp(-logit))
            return labels - p, p * (1 - p)

        for _ in range(ROUNDS):
            for f in range(width):
                g, w = (np.bincount(bins[:, f], x, BINS) for x in rest())
                values, _ = _step(g, w)
                self.tables[f] += RATE * values
                logit += RATE * values[bins[:, f]]
        coarse = bins * COARSE // BINS
        found = []
        for a, b in combinations(range(width), 2):
            cell = coarse[:, a] * COARSE + coarse[:, b]
            g, w = (np.bincount(cell, x, COARSE**2).reshape(COARSE, COARSE) for x in rest())
            found.append((_corner(g, w)[1], a, b))
        self.pairs = [(a, b) for _, a, b in sorted(found, reverse=True)[:PAIRS]]
        for _ in range(ROUNDS):
            for k, (a, b) in enumerate(self.pairs):
                cell = coarse[:, a] * COARSE + coarse[:, b]
                g, w = (np.bincount(cell, x, COARSE**2).reshape(COARSE, COARSE) for x in rest())
                values, _ = _corner(g, w)
                self.pair_tables[k] += RATE * values
                logit += RATE * values.ravel()[cell]

    def _bins(self, rows: np.ndarray) -> np.ndarray:
        return np.stack([np.searchsorted(cuts, rows[:, f], side="right") for f, cuts in enumerate(self.cuts)], axis=1)

    def score(self, rows: np.ndarray) -> np.ndarray:
        """The probability of label 1 for each row."""
        bins = self._bins(rows)
        logit = self.base + sum(self.tables[f][bins[:, f]] for f in range(len(self.cuts)))
        coarse = bins * COARSE // BINS
        for k, (a, b) in enumerate(self.pairs):
            logit = logit + self.pair_tables[k][coarse[:, a], coarse[:, b]]
        return 1 / (1 + np.exp(-logit))


def _features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for part in text_slices(batches, "text"):
        values = [features(t) for t in as_bytes(part.column("text"))]
        yield pa.RecordBatch.from_arrays([part.column("label"), pa.array(values, pa.list_(pa.float64()))], ["label", "values"])


def train(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text", label_col: str = "quality", sample: int = SAMPLE) -> AdditiveModel:
    """Learns from at most ``sample`` labelled documents, chosen by a hash of their ids.

    Without labels, or with one class only, every document gets the share of label 1.
    """
    known = labels.where(F.col(label_col).isNotNull() & F.col(id_col).isNotNull()).select(F.col(id_col).alias("id"), F.col(label_col).cast("int").alias("label"))
    chosen = stored(known.orderBy(F.xxhash64("id"), "id", "label").limit(sample), "quality_sample")
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")).join(F.broadcast(chosen), "id").select("label", "text")
    found = texts.mapInArrow(_features, "label int, values array<double>").toArrow()
    rows = np.array(found.column("values").to_pylist(), np.float64).reshape(-1, len(FEATURES))
    order = np.lexsort((*rows.T, marks := found.column("label").to_numpy()))
    return AdditiveModel(rows[order], marks[order].astype(np.float64))


def _score(batches: Iterator[pa.RecordBatch], model, text_col: str) -> Iterator[pa.RecordBatch]:
    for part in text_slices(batches, "row", field=text_col):
        rows = np.array([features(t) for t in as_bytes(part.column("row").field(text_col))])
        yield pa.RecordBatch.from_arrays([part.column("row"), pa.array(model.value.score(rows))], ["row", "score"])


def scores(docs: DataFrame, model: AdditiveModel, text_col: str = "text") -> DataFrame:
    """Returns each row as the struct ``row`` with its quality score from 0 to 1; NULL texts count as empty."""
    shared = docs.sparkSession.sparkContext.broadcast(model)
    rows = docs.select(F.struct(*docs.columns).alias("row"))
    return rows.mapInArrow(partial(_score, model=shared, text_col=text_col), rows.withColumn("score", F.lit(0.0)).schema)
