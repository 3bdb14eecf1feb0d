"""Mixes sources to target weights: documents become fixed-length blocks, and shards draw blocks of every source.

The documents of a source form one stream of words, cut into blocks of equal
length. Each source has a quota of blocks, and a multinomial draw deals the
quota out to the output shards. The slots that a source gets are numbered
through; a pseudorandom permutation of the source's blocks, a new one for each
pass over them, says which block a slot holds. So every block of a source is
taken equally often or once more, and slots and blocks are joined by number.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cabmeter.llm.batches import partitions, stored
from cabmeter.llm.positions import running_totals

WORD = r"[^\x20\x09-\x0D]+"
SPACE = r"[\x20\x09-\x0D]+"
#: Blocks of one output shard, on average.
SHARD_BLOCKS = 1 << 14
ROUNDS = 4


def targets(sources: DataFrame, pattern: Sequence[float], share: float, repeats: float) -> DataFrame:
    """Adds source_no and target to (source, source_size).

    Sources in order of their names, NULL last, weigh as ``pattern`` says, which
    repeats. They share ``share`` of all words by weight; a target stops at
    ``repeats`` times its source's size and the excess goes to the others.
    """
    placed = running_totals(sources, [F.col("source").asc_nulls_last()]).withColumnRenamed("before", "source_no").drop("size")
    weight = F.element_at(F.array(*(F.lit(float(w)) for w in pattern)), (F.col("source_no") % len(pattern) + 1).cast("int"))
    limit = repeats * F.col("source_size")
    weighed = stored(placed.withColumns({"weight": weight, "limit": limit}), "sources")
    total, level, full = share * (weighed.agg(F.sum("source_size")).first()[0] or 0), 0.0, -1
    while True:
        # Sources that their share would lift above the limit get the limit; what is left is shared anew.
        above = F.col("limit") < F.col("weight") * level
        count, held, weights = weighed.agg(
            F.count_if(above), F.sum(F.when(above, F.col("limit")).otherwise(0.0)), F.sum(F.when(above, 0.0).otherwise(F.col("weight")))
        ).first()
        if count == full or not weights:
            break
        level, full = (total - held) / weights, count
    return weighed.select("source", "source_size", "source_no", F.least("limit", F.col("weight") * level).alias("target"))


def _draw(batches: Iterator[pa.RecordBatch], shards: int, seed: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for source, quota, blocks in zip(*(batch.column(c).to_pylist() for c in ("source_no", "quota", "blocks"))):
            counts = np.random.default_rng([seed, source]).multinomial(quota, np.full(shards, 1 / shards))
            shard = np.flatnonzero(counts)
            first = (np.cumsum(counts) - counts)[shard]
            columns = {"shard": shard, "source_no": np.full(len(shard), source), "first": first, "count": counts[shard], "blocks": np.full(len(shard), blocks)}
            yield pa.RecordBatch.from_pydict(columns)


def permuted(place: np.ndarray, size: int, key: np.ndarray) -> np.ndarray:
    """Where a permutation of ``size`` numbers, chosen by ``key``, sends each place.

    A Feistel network permutes the next even power of two; places that land outside go through it again.
    """
    half = np.uint64(max(1, (max(size - 1, 1).bit_length() + 1) // 2))
    mask = (np.uint64(1) << half) - np.uint64(1)
    out, key = place.astype(np.uint64), key.astype(np.uint64)
    todo = np.arange(len(out))
    while len(todo):
        left, right = out[todo] >> half, out[todo] & mask
        for number in range(ROUNDS):
            mixed = (right + key[todo] * np.uint64(ROUNDS) + np.uint64(number + 1)) * np.uint64(0x9E3779B97F4A7C15)
            mixed = (mixed ^ (mixed >> np.uint64(32))) * np.uint64(0x7FB5D329728EA185)
            left, right = right, left ^ (mixed >> np.uint64(64) - half)
        out[todo] = left << half | right
        todo = todo[out[todo] >= size]
    return out.astype(np.int64)


def _deal(batches: Iterator[pa.RecordBatch], seed: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row in batch.to_pylist():
            slot = np.arange(row["first"], row["first"] + row["count"])
            source = np.full(len(slot), row["source_no"])
            key = ((slot // row["blocks"]).astype(np.uint64) << np.uint64(32)) + np.uint64(seed) * np.uint64(0x7FB5D329) + source.astype(np.uint64)
            block = permuted(slot % row["blocks"], row["blocks"], key)
            yield pa.RecordBatch.from_pydict({"shard": np.full(len(slot), row["shard"]), "source_no": source, "slot": slot, "block": block})


def slots(sources: DataFrame, length: int, repeats: int, seed: int) -> DataFrame:
    """(shard, source_no, slot, block): which block each slot of each output shard holds."""
    blocks = F.ceil(F.col("source_size") / length)
    # Blocks hold ``length`` words but for the last one, so the average turns words into blocks.
    quota = F.least(F.round(F.col("target") * blocks / F.col("source_size")).cast("long"), repeats * blocks)
    quotas = stored(sources.where("source_size > 0").select("source_no", quota.alias("quota"), blocks.alias("blocks")), "quotas")
    shards = (quotas.agg(F.sum("quota")).first()[0] or 0) // SHARD_BLOCKS + 1
    counts = quotas.mapInArrow(partial(_draw, shards=shards, seed=seed), "shard long, source_no long, first long, count long, blocks long")
    dealt = counts.repartition(partitions(sources), "shard", "source_no")
    return dealt.mapInArrow(partial(_deal, seed=seed), "shard long, source_no long, slot long, block long")


def _cut(before: Column, size: Column, length: int, words: Column | None) -> Column:
    """The blocks that a document reaches into, with its first word and number of words in each."""

    def piece(block: Column, text: Column | None) -> Column:
        start = F.greatest(block * length - before, F.lit(0))
        count = F.least((block + 1) * length - before, size) - start
        parts = [block.alias("block"), start.alias("start"), count.alias("count")]
        return F.struct(*parts, *([] if text is None else [F.array_join(F.slice(text, start.cast("int") + 1, count.cast("int")), " ").alias("piece")]))

    reached = F.when(size > 0, F.sequence(F.floor(before / length), F.floor((before + size - 1) / length)))
    if words is None:
        return F.transform(reached, lambda block: piece(block, None))
    # The array around the words binds them once, however many blocks a text fills.
    return F.flatten(F.transform(F.array(words), lambda text: F.transform(reached, lambda block: piece(block, text))))


class Mix:
    """A repeatable mix of documents by source.

    A word is a run of characters other than ASCII white space. NULL texts have
    none, a NULL source is a source of its own, and neither ids nor rows need be
    unique. Documents follow each other by id within their source.
    """

    def __init__(
        self,
        docs: DataFrame,
        pattern: Sequence[float] = (5, 2, 1),
        share: float = 1.0,
        repeats: int = 3,
        length: int = 128,
        seed: int = 2024,
        id_col: str = "doc_id",
        source_col: str = "source",
        text_col: str = "text",
        with_text: bool = False,
    ):
        self.length = length
        text = F.coalesce(F.col(text_col), F.lit(""))
        carried = [text.alias("text")] if with_text else []
        rows = stored(docs.select(F.col(id_col).alias("id"), F.col(source_col).alias("source"), F.regexp_count(text, F.lit(WORD)).cast("long").alias("words"), *carried), "sizes")
        self.sources = stored(targets(rows.groupBy("source").agg(F.sum("words").alias("source_size")), pattern, share, repeats), "targets")
        placed = running_totals(rows, [F.col("id").asc_nulls_last(), F.col("words")], ["source"], F.col("words"))
        named = self.sources.withColumnRenamed("source", "_source")
        self.docs = placed.join(named, placed["source"].eqNullSafe(named["_source"])).drop("_source", "words")
        self.slots = slots(self.sources, length, repeats, seed)

    def taken(self) -> DataFrame:
        """(id, source, size, source_size, target, taken): how many words of each document the mix takes, repeats counted."""
        # As many blocks as the texts fill, so they are merged, never broadcast.
        used = self.slots.groupBy("source_no", "block").agg(F.count(F.lit(1)).alias("times")).hint("merge")
        spans = self.docs.select("*", F.explode_outer(_cut(F.col("before"), F.col("size"), self.length, None)).alias("span"))
        spans = spans.select("*", F.col("span.block").alias("block"), F.col("span.count").alias("count")).drop("span")
        own = ["source_no", "before", "id", "source", "size", "source_size", "target"]
        sums = spans.join(used, ["source_no", "block"], "left").withColumn("taken", F.coalesce(F.col("count") * F.col("times"), F.lit(0)))
        # A document that fills one block at most needs no sum, which also keeps apart those without words.
        several = F.floor(F.col("before") / self.length) != F.floor((F.col("before") + F.col("size") - 1) / self.length)
        several = several & (F.col("size") > 0)
        summed = sums.where(several).groupBy(*own).agg(F.sum("taken").alias("taken"))
        return summed.unionByName(sums.where(~several).select(*own, "taken")).drop("source_no", "before")

    def blocks(self) -> DataFrame:
        """(shard, source, slot, text): the blocks of every output shard; needs a mix made ``with_text``."""
        words = F.split(F.regexp_replace("text", f"^{SPACE}", ""), SPACE)
        spans = self.docs.select("source_no", "source", "before", F.inline(_cut(F.col("before"), F.col("size"), self.length, words)))
        parts = F.array_sort(F.collect_list(F.struct("before", "piece")))
        texts = spans.groupBy("source_no", "source", "block").agg(F.array_join(parts["piece"], " ").alias("text"))
        return self.slots.join(texts, ["source_no", "block"]).select("shard", "source", "slot", "text")
