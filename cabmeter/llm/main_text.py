"""Main text of web pages by a linear-chain conditional random field over leaf blocks.

Each block is described by the elements around it, the words in their class and
id attributes, and the shape of its text. The chain weighs these against what
the neighbouring blocks are; Viterbi decoding finds the best labelling of a page.
"""

from __future__ import annotations

from bisect import bisect_left
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cabmeter.llm.batches import text_slices
from cabmeter.llm.html_blocks import Block, blocks
from cabmeter.llm.labelled_pages import labelled_pages

STEPS, RATE, DECAY = 100, 0.15, 0.002
PLAIN = {"html", "body", "p"}
WORDS, LINKED = (3, 7, 16, 41), (0.05, 0.5, 0.9)


def block_features(block: Block) -> list[str]:
    """Names of the features that a block has."""
    length = len(block.text)
    n_words = block.text.count(" ") + 1
    names = [f"in {tag}" for tag in block.tags if tag not in PLAIN]
    bare = not names
    names += [f"mark {word}" for word in block.marks]
    names.append(f"words {bisect_left(WORDS, n_words)}")
    names.append(f"linked {bisect_left(LINKED, block.linked / length)}")
    if block.text[-1] in ".!?\"”:":
        names.append("ends a sentence")
    if "©" in block.text:
        names.append("copyright")
    if bare:
        names.append("bare")
    return [*names, "any"]


class MainTextModel:
    """Weights of a two-label chain: 1 is main text."""

    def __init__(self, pages: list[tuple[str, set[str]]]):
        parsed = [(cut, [int(b.text in main) for b in cut]) for html, main in pages if (cut := blocks(html))]
        self.numbers: dict[str, int] = {}
        rows = [[[self.numbers.setdefault(n, len(self.numbers)) for n in block_features(b)] for b in cut] for cut, _ in parsed]
        width, length = len(self.numbers), max(map(len, rows), default=0)
        x = np.zeros((len(rows), length, width))
        y = np.zeros((len(rows), length), np.int64)
        there = np.zeros((len(rows), length), bool)
        for i, (page, (_, labels)) in enumerate(zip(rows, parsed)):
            there[i, : len(page)], y[i, : len(page)] = True, labels
            for t, names in enumerate(page):
                x[i, t, names] = 1
        self.weights, self.moves = np.zeros((width, 2)), np.zeros((2, 2))
        self._fit(x[there], y, there)

    def _fit(self, x: np.ndarray, y: np.ndarray, there: np.ndarray) -> None:
        """Raises the likelihood of the labels by gradient steps with momentum scaling."""
        told = np.eye(2)[y] * there[..., None]
        pairs = (there[:, :-1] & there[:, 1:])[..., None, None]
        told_moves = (told[:, :-1, :, None] * told[:, 1:, None, :] * pairs).sum((0, 1))
        params = np.concatenate([self.weights.ravel(), self.moves.ravel()])
        mean, square = np.zeros_like(params), np.zeros_like(params)
        for step in range(1, STEPS + 1 if len(y) else 1):
            weights, moves = params[:-4].reshape(-1, 2), params[-4:].reshape(2, 2)
            score = np.zeros((*y.shape, 2))
            score[there] = x @ weights
            ahead, back = score.copy(), np.zeros_like(score)
            for t in range(1, y.shape[1]):
                ahead[:, t] += np.where(there[:, t, None], np.logaddexp.reduce(ahead[:, t - 1, :, None] + moves, axis=1), ahead[:, t - 1])
            for t in range(y.shape[1] - 2, -1, -1):
                back[:, t] = np.where(there[:, t + 1, None], np.logaddexp.reduce(moves + (score + back)[:, t + 1, None, :], axis=2), 0)
            total = np.logaddexp.reduce(ahead[:, -1], axis=1)[:, None, None]
            single = np.exp(ahead + back - total) * there[..., None]
            double = np.exp(ahead[:, :-1, :, None] + moves + (score + back)[:, 1:, None, :] - total[..., None]) * pairs
            slope = np.concatenate([(x.T @ (told - single)[there]).ravel(), (told_moves - double.sum((0, 1))).ravel()]) / len(y) - DECAY * params
            mean, square = 0.9 * mean + 0.1 * slope, 0.99 * square + 0.01 * slope**2
            params += RATE * (mean / (1 - 0.9**step)) / (np.sqrt(square / (1 - 0.99**step)) + 1e-8)
        self.weights, self.moves = params[:-4].reshape(-1, 2), params[-4:].reshape(2, 2)
        margin, steps = self.weights[:, 1] - self.weights[:, 0], self.moves
        self.margin = dict(zip(self.numbers, margin.tolist()))
        self.steps = steps.tolist()

    def labels(self, cut: list[Block]) -> list[int]:
        """The most likely labels of a page's blocks (Viterbi)."""
        (stay_out, enter), (leave, stay_in) = self.steps
        out = inside = 0.0
        came: list[tuple[int, int]] = []
        for i, block in enumerate(cut):
            own = sum(self.margin.get(n, 0.0) for n in block_features(block))
            if i:
                before = int(inside + leave > out + stay_out), int(inside + stay_in > out + enter)
                out, inside = max(out + stay_out, inside + leave), max(out + enter, inside + stay_in)
                came.append(before)
            inside += own
        label = int(inside > out)
        found = [label]
        for before in reversed(came):
            found.append(label := before[label])
        return found[::-1] if cut else []

    def extract(self, html: str | None) -> str:
        """The main blocks of a page in page order, parted by an empty line."""
        cut = blocks(html)
        return "\n\n".join(b.text for b, main in zip(cut, self.labels(cut)) if main)


def _extract(batches: Iterator[pa.RecordBatch], model, html_col: str) -> Iterator[pa.RecordBatch]:
    for part in text_slices(batches, "row", field=html_col):
        texts = [model.value.extract(h) for h in part.column("row").field(html_col).to_pylist()]
        yield pa.RecordBatch.from_arrays([part.column("row"), pa.array(texts, pa.string())], ["row", "main_text"])


def main_texts(pages: DataFrame, html_col: str = "html", model: MainTextModel | None = None) -> DataFrame:
    """Returns each page as the struct ``row`` with its main text; a page without any has the empty text.

    Without a model, one is trained on the composed pages of ``labelled_pages``.
    """
    shared = pages.sparkSession.sparkContext.broadcast(model or MainTextModel(labelled_pages()))
    rows = pages.select(F.struct(*pages.columns).alias("row"))
    return rows.mapInArrow(partial(_extract, model=shared, html_col=html_col), rows.withColumn("main_text", F.lit("")).schema)
