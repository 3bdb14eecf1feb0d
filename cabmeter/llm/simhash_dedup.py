"""Near duplicates: SimHash fingerprints linked by meeting in the middle.

Two fingerprints that differ in at most r bits differ in at most 2r/3 of them
once the right one of three blocks is masked out. Within each of the three
masked views, every fingerprint emits all variants within half of that radius;
two close fingerprints then share a variant. Variants are shuffled, fingerprints
that meet are compared in full, and pairs within r bits are linked.

Equal fingerprints are folded first, so copies of a text cost nothing here.
Variants travel as packed arrays, nine bytes each.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial
from itertools import accumulate, combinations, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from cabmeter.llm.batches import as_bytes, partitions, row_key, stored, text_slices
from cabmeter.llm.components import components

SEED = 42
BLOCKS = (range(0, 21), range(21, 42), range(42, 64))
#: Variants that meet in one cell at most, on average; there are more cells than shuffle partitions where that takes more.
CELL_VARIANTS = 4_000_000
PACKED = "cell int, prints binary, masks binary"


def fingerprint(text: bytes, shingle: int) -> int:
    """The 64-bit SimHash of a text's word shingles, repeats included; 0 without words."""
    words = text.lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = list(accumulate(len(w) + 1 for w in words))
    starts = [0, *ends[: max(0, len(words) - shingle)]]
    parts = [joined[a : b - 1] for a, b in zip(starts, ends[shingle - 1 :] or ends[-1:])]
    hashes = np.fromiter(map(xxh64_intdigest, parts, repeat(SEED)), "<u8", len(parts))
    ones = np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > len(parts), bitorder="little").view("<u8")[0])


def _fingerprints(batches: Iterator[pa.RecordBatch], shingle: int) -> Iterator[pa.RecordBatch]:
    for part in text_slices(batches, "text"):
        prints = np.array([fingerprint(t, shingle) for t in as_bytes(part.column("text"))], np.uint64)
        columns = {name: part.column(name) for name in part.schema.names if name != "text"}
        yield pa.RecordBatch.from_pydict(columns | {"print": pa.array(prints.view(np.int64))})


def _with_print(rows: DataFrame, shingle: int) -> DataFrame:
    """Replaces the text of each row by its fingerprint."""
    schema = rows.drop("text").withColumn("print", F.lit(0).cast("long")).schema
    return rows.mapInArrow(partial(_fingerprints, shingle=shingle), schema)


def fingerprints(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle: int = 4) -> DataFrame:
    """(id, print) for each document; the 64 bits are held in a signed long. NULL texts have no words."""
    return _with_print(docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")), shingle)


def text_digest(text: Column) -> Column:
    """SHA-256 of a text as it stands; NULL counts as empty."""
    return F.unhex(F.sha2(F.coalesce(text, F.lit("")), 256))


def balls(distance: int) -> tuple[np.ndarray, np.ndarray]:
    """The bits kept and the bits flipped by each variant that a fingerprint emits."""
    half = (2 * distance // 3 + 1) // 2
    keep, flip = [], []
    for block in BLOCKS:
        bits = [b for b in range(64) if b not in block]
        mask = sum(1 << b for b in bits)
        for n in range(half + 1):
            for chosen in combinations(bits, n):
                keep.append(mask)
                flip.append(sum(1 << b for b in chosen))
    return np.array(keep, np.uint64), np.array(flip, np.uint64)


def _emit(batches: Iterator[pa.RecordBatch], distance: int, cells: int) -> Iterator[pa.RecordBatch]:
    keep, flip = balls(distance)
    number = np.arange(len(keep), dtype=np.uint16)
    for batch in batches:
        own = batch.column("print").to_numpy().view(np.uint64)
        variants = (own[:, None] & keep) ^ flip
        cell = ((variants * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(33)) % np.uint64(cells)
        cell = cell.ravel().astype(np.int32)
        order = np.argsort(cell, kind="stable")
        prints, masks = np.repeat(own, len(keep))[order], np.tile(number, len(own))[order]
        found, starts = np.unique(cell[order], return_index=True)
        ends = [*starts[1:], len(order)]
        yield pa.RecordBatch.from_arrays(
            [
                pa.array(found),
                pa.array([prints[a:b].tobytes() for a, b in zip(starts, ends)], pa.binary()),
                pa.array([masks[a:b].tobytes() for a, b in zip(starts, ends)], pa.binary()),
            ],
            ["cell", "prints", "masks"],
        )


def linked(prints: np.ndarray, distance: int) -> list[tuple[int, np.ndarray]]:
    """Links (one, others) that join the given fingerprints as all their close pairs would.

    A fingerprint reached once is not compared again, so a dense group takes few passes.
    """
    rest, waiting, links = np.unique(prints), np.empty(0, np.uint64), []
    while len(rest):
        if not len(waiting):
            waiting, rest = rest[:1], rest[1:]
        one, waiting = waiting[0], waiting[1:]
        near = np.bitwise_count(rest ^ one) <= distance
        if near.any():
            links.append((one, rest[near]))
            waiting, rest = np.concatenate([waiting, rest[near]]), rest[~near]
    return links


def _meet(table: pa.Table, distance: int) -> pa.Table:
    """Verified links among the fingerprints of one cell that share a variant."""
    keep, flip = balls(distance)
    prints = np.frombuffer(b"".join(table.column("prints").to_pylist()), np.uint64)
    masks = np.frombuffer(b"".join(table.column("masks").to_pylist()), np.uint16)
    variants = (prints & keep[masks]) ^ flip[masks]
    order = np.argsort(variants)
    variants, prints = variants[order], prints[order]
    starts = np.flatnonzero(np.concatenate([[True], variants[1:] != variants[:-1]]))
    sizes = np.diff(np.append(starts, len(variants)))
    pairs = starts[sizes == 2]
    a, b = prints[pairs], prints[pairs + 1]
    close = (np.bitwise_count(a ^ b) <= distance) & (a != b)
    left, right = [a[close]], [b[close]]
    for start, size in zip(starts[sizes > 2], sizes[sizes > 2]):
        for one, others in linked(prints[start : start + size], distance):
            left.append(np.full(len(others), one, np.uint64))
            right.append(others)
    edges = np.unique(np.stack([np.concatenate(left), np.concatenate(right)], axis=1), axis=0)
    return pa.table({"u": edges[:, 0].copy().view(np.int64), "v": edges[:, 1].copy().view(np.int64)})


def links(prints: DataFrame, distance: int) -> DataFrame:
    """(u, v): links between the distinct fingerprints of ``print`` that connect all pairs within ``distance`` bits."""
    distinct = prints.select("print").distinct()
    cells = max(partitions(prints), distinct.count() * len(balls(distance)[0]) // CELL_VARIANTS + 1)
    packed = distinct.mapInArrow(partial(_emit, distance=distance, cells=cells), PACKED)

    def meet(table: pa.Table) -> pa.Table:
        return _meet(table, distance)

    return packed.groupBy("cell").applyInArrow(meet, "u long, v long")


def _grouped(rows: DataFrame, least: str, distance: int) -> DataFrame:
    """(print, first, root): each fingerprint, the smallest ``least`` of its rows, and the fingerprint that names its component."""
    first = stored(rows.groupBy("print").agg(F.min(least).alias("first")), "distinct_fingerprints")
    roots = components(links(first, distance)).withColumnRenamed("node", "print")
    return first.join(roots, "print", "left").withColumn("root", F.coalesce("root", "print"))


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle: int = 4, distance: int = 4) -> DataFrame:
    """Returns (id, print, component_id) for each document.

    Documents are linked when their fingerprints differ in at most ``distance``
    bits; component_id is the smallest id that a document reaches over links,
    itself included. Texts without words have fingerprint 0 and are linked like
    any other. A NULL id never names a component unless it has no other member.
    """
    rows = stored(fingerprints(docs, id_col, text_col, shingle), "fingerprints")
    grouped = _grouped(rows, "id", distance)
    least = grouped.groupBy("root").agg(F.min("first").alias("component_id"))
    named = stored(grouped.join(least, "root").select("print", "component_id"), "components")
    return rows.join(named, "print").select("id", "print", "component_id")


def drop_near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle: int = 4, distance: int = 4) -> DataFrame:
    """Keeps one document of each group of near duplicates: the one with the smallest id.

    All columns stay as they are. A NULL id ranks behind every other. Ids need
    not be unique: rows are told apart by id and text, and of rows that agree in
    both one stays.
    """
    ranked = F.struct(F.col(id_col).isNull().alias("no_id"), F.col(id_col).alias("id"), text_digest(F.col(text_col)).alias("digest"))
    rows = docs.select(ranked.alias("rank"), F.col(text_col).alias("text"))
    prints = stored(_with_print(rows, shingle), "fingerprints")
    least = _grouped(prints, "rank", distance).groupBy("root").agg(F.min("first").alias("kept"))
    kept = least.select(row_key("kept.id").alias("key"), "kept.digest")
    keyed = docs.select(F.struct(*docs.columns).alias("row"), row_key(id_col).alias("key"), text_digest(F.col(text_col)).alias("digest"))
    matched = keyed.join(kept, ["key", "digest"], "left_semi")
    return matched.groupBy("key", "digest").agg(F.first("row").alias("row")).select("row.*")
