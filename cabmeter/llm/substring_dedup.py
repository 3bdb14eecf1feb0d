"""Removes passages that repeat across documents: seed, extend, keep the maximal repeats.

Seeds are winnowed anchors: of the word grams inside a window of ``length``
words, the one with the smallest hash. Equal windows always have equal anchors,
so documents are joined on anchors alone. Around each anchor a document carries
the hashes of the windows that it seeds, one after the other to the left and to
the right; matching them against the smallest document that has the same window
extends the match both ways, and adjoining matches merge into maximal repeats.

Windows that repeat inside one batch are settled there: only the document with
the smallest id sends its copies on, so a passage found in a third of all
documents reaches its cell from one document per batch. Windows around a common
phrase, such as a license line, share an anchor without being equal; where that
would overload a cell, they are dealt out by their own hash instead.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType
from xxhash import xxh64_intdigest

from cabmeter.llm.batches import as_bytes, int_lists, partitions, stored, text_slices
from cabmeter.llm.positions import running_totals

GRAM = 8
#: Text whose windows meet in one cell at most, on average; there are more cells than shuffle partitions where that takes more.
CELL_BYTES = 16 << 20
#: A cell that would get this many times the average is dealt out by window. One document in SAMPLED shows which.
OVERLOAD, SAMPLED = 4, 32
LAST = np.iinfo(np.int64).max
BASE = 0x9E3779B97F4A7C15 | 1
RUNS = "cell int, ids array<long>, keys array<long>, starts array<int>, counts array<int>, windows binary"
COVERS = "id long, key long, start int, count int"


class WordHashes(dict):
    """64-bit hashes of words, kept for the words seen lately."""

    LIMIT = 1 << 19

    def __missing__(self, word: bytes) -> int:
        if len(self) >= self.LIMIT:
            self.clear()
        value = self[word] = xxh64_intdigest(word)
        return value


def _powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    up, down = np.full(n, BASE, np.uint64), np.full(n, pow(BASE, -1, 1 << 64), np.uint64)
    up[:1] = down[:1] = 1
    return np.cumprod(up), np.cumprod(down)


def _mixed(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(31))) * np.uint64(0x7FB5D329728EA185)
    return x ^ (x >> np.uint64(27))


def _least(x: np.ndarray, width: int) -> np.ndarray:
    """The minimum of every ``width`` neighbouring values."""
    step = 1
    while 2 * step <= width:
        x = np.minimum(x[:-step], x[step:])
        step *= 2
    return np.minimum(x[: len(x) - (width - step)], x[width - step :]) if width > step else x


def windows(words: list[bytes], length: int, hashes: WordHashes) -> tuple[np.ndarray, np.ndarray]:
    """(anchor, hash) of every window of ``length`` words of one text, by the window's first word."""
    if len(words) < length:
        return np.empty(0, np.uint64), np.empty(0, np.uint64)
    up, down = _powers(len(words))
    total = np.zeros(len(words) + 1, np.uint64)
    np.cumsum(np.fromiter(map(hashes.__getitem__, words), np.uint64, len(words)) * up, out=total[1:])
    gram = min(GRAM, length)
    grams = _mixed((total[gram:] - total[:-gram]) * down[: len(words) - gram + 1])
    return _least(grams, length - gram + 1), (total[length:] - total[:-length]) * down[: len(words) - length + 1]


def _runs(*same: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Starts and lengths of the stretches in which every given array keeps its value."""
    change = np.zeros(len(same[0]), bool)
    change[:1] = True
    for x in same:
        change[1:] |= x[1:] != x[:-1]
    starts = np.flatnonzero(change)
    return starts, np.diff(np.append(starts, len(change)))


def _repeated(window: np.ndarray, rank: np.ndarray) -> np.ndarray:
    """Whether each window also lies in a document of lower rank."""
    order = np.lexsort((rank, window))
    starts, sizes = _runs(window[order])
    later = np.empty(len(window), bool)
    later[order] = rank[order] > np.repeat(rank[order][starts], sizes)
    return later


def _dealt(batches: Iterator[pa.RecordBatch], length: int, cells: int, hot: np.ndarray) -> Iterator[tuple]:
    """(documents, row, start, window, cell) of every window in each slice of a batch."""
    hashes = WordHashes()
    for part in text_slices(batches, "text", 6 << 20):
        found = [windows(t.split(), length, hashes) for t in as_bytes(part.column("text"))]
        counts = np.array([len(w) for _, w in found], np.int64)
        if not counts.sum():
            continue
        anchor, window = (np.concatenate(x) for x in zip(*found))
        del found
        row = np.repeat(np.arange(len(counts)), counts)
        ids, keys = part.column("id").to_numpy(), part.column("key").to_numpy()
        start = np.arange(len(row)) - np.repeat(np.cumsum(counts) - counts, counts)
        # What this batch has settled goes to negative cells by text, the rest is dealt out by anchor: also the
        # second copy within one document, as another batch may hold an earlier document with the same window.
        later = _repeated(window, ids[row])
        cell = (_mixed(anchor) % np.uint64(cells)).astype(np.int64)
        cell = np.where(np.isin(cell, hot), (_mixed(window) % np.uint64(cells)).astype(np.int64), cell)
        yield ids, keys, row, start, window, np.where(later, -1 - keys[row] % cells, cell)


def _load(batches: Iterator[pa.RecordBatch], length: int, cells: int) -> Iterator[pa.RecordBatch]:
    for *_, cell in _dealt(batches, length, cells, np.empty(0, np.int64)):
        found, n = np.unique(cell[cell >= 0], return_counts=True)
        yield pa.RecordBatch.from_pydict({"cell": found, "n": n})


def overloaded(docs: DataFrame, length: int, cells: int) -> np.ndarray:
    """Cells that windows with a common anchor would overload: at most one in OVERLOAD.

    Only the balance of the work depends on them; equal windows meet in either case.
    """
    loads = docs.where(F.rand(0) * SAMPLED < 1).mapInArrow(partial(_load, length=length, cells=cells), "cell long, n long")
    loads = stored(loads.groupBy("cell").agg(F.sum("n").alias("n")), "cell_loads")
    limit = OVERLOAD * (loads.agg(F.sum("n")).first()[0] or 0) / cells
    return np.array(sorted(r["cell"] for r in loads.where(F.col("n") > limit).select("cell").collect()), np.int64)


def _seed(batches: Iterator[pa.RecordBatch], length: int, cells: int, hot: np.ndarray) -> Iterator[pa.RecordBatch]:
    for ids, keys, row, start, window, cell in _dealt(batches, length, cells, hot):
        order = np.argsort(cell, kind="stable")
        cell, row, start, window = cell[order], row[order], start[order], window[order]
        at, size = _runs(cell, row, start - np.arange(len(start)))
        groups, members = _runs(cell[at])
        ends = np.append(at[groups[1:]], len(cell))
        yield pa.RecordBatch.from_arrays(
            [
                pa.array(cell[at][groups].astype(np.int32)),
                int_lists(ids[row[at]], members),
                int_lists(keys[row[at]], members),
                int_lists(start[at].astype(np.int32), members),
                int_lists(size.astype(np.int32), members),
                pa.array([b"" if cell[a] < 0 else window[a:b].tobytes() for a, b in zip(at[groups], ends)], pa.binary()),
            ],
            ["cell", "ids", "keys", "starts", "counts", "windows"],
        )


def _extend(table: pa.Table) -> pa.Table:
    """The runs of windows in one cell that a document with a smaller id has too."""
    flat = {c: table.column(c).combine_chunks().flatten().to_numpy() for c in ("ids", "keys", "starts", "counts")}
    if table.column("cell")[0].as_py() < 0:
        return pa.table({"id": flat["ids"], "key": flat["keys"], "start": flat["starts"], "count": flat["counts"]})
    window = np.frombuffer(b"".join(table.column("windows").to_pylist()), np.uint64)
    run = np.repeat(np.arange(len(flat["ids"])), flat["counts"])
    start = np.arange(len(run)) - np.repeat(np.cumsum(flat["counts"]) - flat["counts"], flat["counts"]) + flat["starts"][run]
    later = _repeated(window, flat["ids"][run])
    run, start = run[later], start[later]
    at, size = _runs(run, start - np.arange(len(start)))
    return pa.table(
        {
            "id": flat["ids"][run[at]],
            "key": flat["keys"][run[at]],
            "start": start[at].astype(np.int32),
            "count": size.astype(np.int32),
        }
    )


def repeats(docs: DataFrame, length: int) -> DataFrame:
    """(id, key, start, count): runs of windows that also start in a document with a smaller id.

    ``docs`` has id, key (a hash of the text, as ids may repeat) and text.
    """
    size = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    cells = max(2 * partitions(docs), size // CELL_BYTES + 1)
    seeds = docs.mapInArrow(partial(_seed, length=length, cells=cells, hot=overloaded(docs, length, cells)), RUNS)
    return seeds.groupBy("cell").applyInArrow(_extend, COVERS)


def _cut(batches: Iterator[pa.RecordBatch], length: int) -> Iterator[pa.RecordBatch]:
    for part in text_slices(batches, "text"):
        n_words, removed, kept = [], [], []
        for text, runs in zip(as_bytes(part.column("text")), part.column("runs").to_pylist()):
            words = text.split()
            edge = np.zeros(len(words) + 1, np.int64)
            for run in runs or ():
                edge[run["start"]] += 1
                edge[run["start"] + run["count"] + length - 1] -= 1
            stay = np.cumsum(edge[:-1]) == 0
            n_words.append(len(words))
            removed.append(len(words) - int(stay.sum()))
            kept.append(b" ".join(words if stay.all() else [w for w, s in zip(words, stay) if s]))
        yield pa.RecordBatch.from_arrays(
            [part.column("id"), pa.array(n_words, pa.int64()), pa.array(removed, pa.int64()), pa.array(kept, pa.binary()).cast(pa.string())],
            ["id", "n_words", "n_removed", "kept"],
        )


def without_repeats(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", length: int = 50) -> DataFrame:
    """Returns (id, n_words, n_removed, kept) for each document.

    Every word goes that lies in a window of ``length`` words which also starts
    in a document with a smaller id; ``kept`` joins the other words by one space.
    Windows are judged on the texts as given. NULL texts have no words, texts
    shorter than the window stay whole, and a NULL id counts as the largest. Ids
    that are no whole numbers are numbered in their order first.
    """
    if not isinstance(docs.schema[id_col].dataType, IntegralType):
        ids = docs.select(F.col(id_col).alias("_id")).where("_id is not null").distinct()
        ranks = stored(running_totals(ids, [F.col("_id")]).select("_id", F.col("before").alias("_rank")), "id_ranks")
        texts = docs.select(F.col(id_col).alias("_id"), F.col(text_col).alias("text")).join(ranks, "_id", "left")
        found = without_repeats(texts.select("_rank", "text"), "_rank", "text", length).withColumnRenamed("id", "_rank")
        return found.join(ranks, "_rank", "left").select(F.col("_id").alias("id"), "n_words", "n_removed", "kept")
    rows = docs.select(
        F.col(id_col).cast("long").alias("own_id"),
        F.coalesce(F.col(id_col).cast("long"), F.lit(LAST)).alias("id"),
        F.xxhash64(text_col).alias("key"),
        F.col(text_col).alias("text"),
    )
    runs = repeats(rows.select("id", "key", "text"), length)
    runs = runs.groupBy("id", "key").agg(F.collect_set(F.struct("start", "count")).alias("runs"))
    found = rows.join(runs, ["id", "key"], "left").select(F.col("own_id").alias("id"), "text", "runs")
    return found.mapInArrow(partial(_cut, length=length), "id long, n_words long, n_removed long, kept string")
