"""Finds benchmark passages in documents by Wu-Manber search over words.

Patterns are windows of consecutive benchmark words. A table of shifts, indexed
by the hash of a block of words, says how far a cursor may jump without missing
a pattern; where it says zero, the same hash names the bucket of patterns that
end in this block. The hash of all words selects the one pattern of the bucket
that may match, however full it is, and a comparison word by word decides. Many
cursors advance at once, each over its own stretch of a batch of documents.

Patterns of different lengths get tables of their own, so a short benchmark item
does not shorten the jumps for all others.
"""

from __future__ import annotations

from array import array
from collections.abc import Iterable, Iterator
from functools import partial
from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cabmeter.llm.batches import as_bytes, stored, text_slices

#: ASCII letters in lower case and digits stay, other ASCII characters part words, all other bytes belong to words.
WORD_BYTES = bytes(b if b >= 128 or chr(b).isalnum() else 32 for b in range(256)).lower()
TABLE_BITS = 20
STRETCH = 512
PATTERN_BYTES = 16 << 20
MIX = (0x9E3779B97F4A7C15, 0x7FB5D329728EA185)
HITS = "array<struct<start:int,end:int>>"


def words_of(text: bytes) -> list[bytes]:
    return text.translate(WORD_BYTES).split()


def _hash(words: Iterable[np.ndarray], factor: int = MIX[0]) -> np.ndarray:
    value = np.uint64(0)
    for word in words:
        value = (value + word.astype(np.uint64)) * np.uint64(factor)
        value ^= value >> np.uint64(32)
    return value * np.uint64(factor)


class Patterns:
    """Shift and bucket tables for word patterns of one length.

    A pattern is a place in ``words``, the numbered words of the benchmark, so
    overlapping patterns share their words. Equal patterns are one, whose items
    are ``items[first[pattern] : first[pattern + 1]]``.
    """

    def __init__(self, words: np.ndarray, starts: np.ndarray, items: np.ndarray, length: int):
        self.words, self.length, self.block = words, length, min(2, length)
        self.shift = np.full(1 << TABLE_BITS, length - self.block + 1, np.int16)
        for end in range(self.block, length + 1):
            np.minimum.at(self.shift, self._suffix(words, starts + end), length - end)
        factor = MIX[1]
        while True:
            keys = self._keys(words, starts + length, factor)
            order = np.lexsort((items, keys))
            new = np.append(True, keys[order][1:] != keys[order][:-1])
            chosen = starts[order][new]
            group = np.cumsum(new) - 1
            if all((words[starts[order] + i] == words[chosen[group] + i]).all() for i in range(length)):
                break
            factor += 2  # two patterns had one key
        self.factor, self.keys, self.starts = factor, keys[order][new], chosen
        own = np.append(True, (items[order][1:] != items[order][:-1]) | new[1:])
        self.items = items[order][own]
        self.first = np.searchsorted(group[own], np.arange(len(chosen) + 1))

    def _suffix(self, words: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """The bucket of the block that ends before each place."""
        return (_hash(words[ends - self.block + i] for i in range(self.block)) >> np.uint64(64 - TABLE_BITS)).astype(np.int64)

    def _keys(self, words: np.ndarray, ends: np.ndarray, factor: int) -> np.ndarray:
        """Bucket and hash of the pattern that ends before each place."""
        whole = _hash((words[ends - self.length + i] for i in range(self.length)), factor)
        return self._suffix(words, ends).astype(np.uint64) << np.uint64(64 - TABLE_BITS) | whole >> np.uint64(TABLE_BITS)

    def search(self, text: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """(start, pattern) of every occurrence in a sequence of word numbers."""
        ends = [np.empty(0, np.int64)]
        cursor = np.arange(self.length, len(text) + 1, STRETCH)
        stop = np.minimum(cursor + STRETCH, len(text) + 1)
        while len(cursor):
            shift = self.shift[self._suffix(text, cursor)]
            ends.append(cursor[shift == 0])
            cursor = cursor + np.maximum(shift, 1)
            cursor, stop = cursor[cursor < stop], stop[cursor < stop]
        end = np.concatenate(ends)
        keys = self._keys(text, end, self.factor)
        pattern = np.minimum(np.searchsorted(self.keys, keys), len(self.keys) - 1)
        end, pattern = end[self.keys[pattern] == keys], pattern[self.keys[pattern] == keys]
        same = np.ones(len(end), bool)
        for i in range(self.length):
            same &= text[end - self.length + i] == self.words[self.starts[pattern] + i]
        return end[same] - self.length, pattern[same]


def compile_patterns(items: Iterable[tuple[int, str | None]], length: int) -> tuple[dict[bytes, int], list[Patterns]]:
    """Numbers the benchmark's words and builds tables for each pattern length.

    Every ``length`` consecutive words of an item are a pattern; an item with
    fewer words is one pattern; one without words has none.
    """
    numbers: dict[bytes, int] = {}
    flat, names, counts = array("i"), array("q"), array("q")
    for item, text in items:
        before = len(flat)
        flat.extend(numbers.setdefault(w, len(numbers) + 1) for w in words_of((text or "").encode()))
        names.append(item)
        counts.append(len(flat) - before)
    words, names, counts = np.array(flat, np.int32), np.array(names, np.int64), np.array(counts, np.int64)
    begins, tables = np.cumsum(counts) - counts, []
    for size in range(1, length + 1):
        chosen = np.flatnonzero(np.minimum(counts, length) == size)
        if len(chosen):
            n = counts[chosen] - size + 1
            starts = np.arange(n.sum()) + np.repeat(begins[chosen] - np.cumsum(n) + n, n)
            tables.append(Patterns(words, starts, np.repeat(names[chosen], n), size))
    return numbers, tables


def _scan(batches: Iterator[pa.RecordBatch], text_col: str, compiled) -> Iterator[pa.RecordBatch]:
    numbers, tables = compiled.value
    for part in text_slices(batches, "row", 8 << 20, text_col):
        counts, flat = [], []
        for text in as_bytes(part.column("row").field(text_col)):
            words = words_of(text)
            counts.append(len(words))
            flat.extend(map(numbers.get, words, repeat(0)))
            flat.append(-1)  # no pattern crosses from one text into the next
        begins = np.cumsum([0, *(n + 1 for n in counts)])
        sequence = np.fromiter(flat, np.int32, len(flat))
        spans = [[(r["start"], r["end"]) for r in x] for x in part.column("hits").to_pylist()]
        items = [set(x) for x in part.column("item_ids").to_pylist()]
        for table in tables:
            starts, found = table.search(sequence)
            for start, pattern, row in zip(starts.tolist(), found.tolist(), (np.searchsorted(begins, starts, side="right") - 1).tolist()):
                spans[row].append((start - int(begins[row]), start - int(begins[row]) + table.length))
                items[row].update(table.items[table.first[pattern] : table.first[pattern + 1]].tolist())
        columns = {name: part.column(name) for name in part.schema.names}
        columns["n_words"] = pa.array(counts, pa.int64())
        columns["hits"] = pa.array([_merged(x) for x in spans], pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32())])))
        columns["item_ids"] = pa.array([sorted(x) for x in items], pa.list_(pa.int64()))
        yield pa.RecordBatch.from_pydict(columns)


def _merged(spans: list[tuple[int, int]]) -> list[dict]:
    out: list[dict] = []
    for start, end in sorted(spans):
        if out and start <= out[-1]["end"]:
            out[-1]["end"] = max(end, out[-1]["end"])
        else:
            out.append({"start": start, "end": end})
    return out


def benchmark_hits(
    docs: DataFrame,
    benchmark: DataFrame,
    text_col: str = "text",
    item_col: str = "item_id",
    item_text_col: str = "text",
    length: int = 10,
    pattern_bytes: int = PATTERN_BYTES,
) -> DataFrame:
    """Returns each document as the struct ``row``, with n_words, hits and item_ids beside it.

    hits are the merged word ranges [start, end) that lie in an occurrence of a
    benchmark pattern, item_ids the items that have one. Words are runs of ASCII
    letters (lower-cased), digits and non-ASCII characters; NULL texts have none.

    The benchmark is taken in blocks of about ``pattern_bytes`` of text, which
    bounds what the driver compiles and the executors hold; documents pass through
    one search for each block and are stored between searches.
    """
    spark = docs.sparkSession
    items = benchmark.where(F.col(item_col).isNotNull()).select(F.col(item_col).cast("long").alias("item"), F.col(item_text_col).alias("text"))
    size = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = size // pattern_bytes + 1
    found = docs.select(
        F.struct(*docs.columns).alias("row"),
        F.lit(0).cast("long").alias("n_words"),
        F.array().cast(HITS).alias("hits"),
        F.array().cast("array<long>").alias("item_ids"),
    )
    for block in range(blocks):
        chosen = items.where(F.pmod(F.xxhash64("item", "text"), F.lit(blocks)) == block).toLocalIterator()
        compiled = spark.sparkContext.broadcast(compile_patterns(chosen, length))
        found = found if block == 0 else stored(found, "benchmark_hits")
        found = found.mapInArrow(partial(_scan, text_col=text_col, compiled=compiled), found.schema)
    return found


def drop_contaminated(docs: DataFrame, benchmark: DataFrame, **options) -> DataFrame:
    """The documents without any benchmark passage; all columns stay as they are."""
    return benchmark_hits(docs, benchmark, **options).where(F.size("hits") == 0).select("row.*")
