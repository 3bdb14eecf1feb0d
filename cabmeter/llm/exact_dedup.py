"""Exact duplicates through a sharded cuckoo index of live text digests.

Texts are equal when their SHA-256 digests are equal after white space is
removed. Digests are spread over shards by their own bits; each shard keeps a
cuckoo filter whose slots carry a 16-bit tag, with the full digest and its
counters stored in the same bucket. A tag that matches is only a hint: the
stored digest decides. A shard that overflows doubles and is refilled from its
stored keys.

Copies of one text are folded in salted lanes before they reach their shard, so
a text that makes up a third of all rows arrives as a handful of rows.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cabmeter.llm.batches import row_key, stored

BUCKET = 4
KICKS = 200
LANES = 16
SHARD_ROWS = 50_000


class CuckooIndex:
    """Maps live digests to values; supports insertion, lookup and deletion."""

    def __init__(self, capacity: int = 64):
        self._allocate(max(2, 1 << (max(1, capacity) * 5 // (4 * BUCKET)).bit_length()))

    def _allocate(self, buckets: int) -> None:
        self.mask = buckets - 1
        self.tags = [0] * (buckets * BUCKET)
        self.items: list = [None] * (buckets * BUCKET)
        self.size = 0

    def _places(self, digest: bytes) -> tuple[int, int, int]:
        tag = int.from_bytes(digest[:2], "big") or 1
        first = int.from_bytes(digest[-8:], "big") & self.mask
        return tag, first, self._other(first, tag)

    def _other(self, bucket: int, tag: int) -> int:
        return (bucket ^ (tag * 0x5BD1E995)) & self.mask

    def _slot(self, digest: bytes) -> int:
        tag, first, second = self._places(digest)
        for bucket in (first, second):
            for slot in range(bucket * BUCKET, bucket * BUCKET + BUCKET):
                if self.tags[slot] == tag and self.items[slot][0] == digest:
                    return slot
        return -1

    def get(self, digest: bytes):
        slot = self._slot(digest)
        return None if slot < 0 else self.items[slot][1]

    def put(self, digest: bytes, value) -> None:
        """Stores a value, replacing the one of a digest that is already live."""
        slot = self._slot(digest)
        if slot >= 0:
            self.items[slot] = (digest, value)
            return
        item = (digest, value)
        tag, bucket, second = self._places(digest)
        for kick in range(KICKS):
            for target in (bucket, second):
                for slot in range(target * BUCKET, target * BUCKET + BUCKET):
                    if not self.tags[slot]:
                        self.tags[slot], self.items[slot] = tag, item
                        self.size += 1
                        return
            # Both buckets are full: take the place of one item, which moves to its other bucket.
            slot = second * BUCKET + kick % BUCKET
            (tag, self.tags[slot]), (item, self.items[slot]) = (self.tags[slot], tag), (self.items[slot], item)
            bucket = second = self._other(second, tag)
        live = [*self, item]
        self._allocate(2 * (self.mask + 1))
        for key, kept in live:
            self.put(key, kept)

    def delete(self, digest: bytes) -> bool:
        slot = self._slot(digest)
        if slot < 0:
            return False
        self.tags[slot], self.items[slot] = 0, None
        self.size -= 1
        return True

    def __iter__(self) -> Iterator[tuple[bytes, object]]:
        return (item for item in self.items if item is not None)

    def __len__(self) -> int:
        return self.size


def digest(text: Column) -> Column:
    """SHA-256 of a text without its ASCII white space; NULL counts as empty."""
    return F.unhex(F.sha2(F.regexp_replace(F.coalesce(text, F.lit("")), r"[\x20\x09-\x0D]+", ""), 256))


def _fold(table: pa.Table) -> pa.Table:
    """One row for each live digest of a shard: insertions first, then deletions."""
    rows = table.to_pydict()
    index = CuckooIndex(table.num_rows)
    order = sorted(range(table.num_rows), key=lambda i: rows["copies"][i] < 0)
    for i in order:
        key, copies, best = rows["digest"][i], rows["copies"][i], rows["best"][i]
        held = index.get(key)
        if held is not None:
            copies += held[0]
            best = min(held[1], best, key=_rank)
        if copies > 0:
            index.put(key, (copies, best))
        elif held is not None:
            index.delete(key)
    live = list(index)
    return pa.table(
        {
            "digest": pa.array([k for k, _ in live], table.schema.field("digest").type),
            "copies": pa.array([v[0] for _, v in live], pa.int64()),
            "best": pa.array([v[1] for _, v in live], table.schema.field("best").type),
        }
    )


def _rank(best: dict) -> tuple:
    return best["shorter"], best["no_id"], best["id"] if best["id"] is not None else 0


def fold_index(changes: DataFrame) -> DataFrame:
    """Applies signed changes to an index of live digests.

    ``changes`` has digest, copies (negative for deletions) and best, the
    preferred row among the inserted ones. The rows of an existing index are
    themselves changes, so an index is maintained by folding its union with the
    new ones. A digest whose copies reach zero is no longer live. Deletions leave
    ``best`` as it is; ``updated_index`` finds another row where it was deleted.
    """
    lanes = changes.groupBy("digest", F.pmod(F.xxhash64("best", "copies"), F.lit(LANES)).alias("lane"), (F.col("copies") < 0).alias("gone")).agg(
        F.sum("copies").alias("copies"), F.min("best").alias("best")
    )
    lanes = stored(lanes.select("digest", "copies", "best"), "digest_lanes")
    shards = lanes.count() // SHARD_ROWS + 1
    schema = lanes.schema
    return lanes.groupBy(F.pmod(F.xxhash64("digest"), F.lit(shards)).alias("shard")).applyInArrow(_fold, schema)


def digests(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """One row for each document: digest, copies (1) and its rank as the copy to keep."""
    return docs.select(
        digest(F.col(text_col)).alias("digest"),
        F.lit(1).cast("long").alias("copies"),
        F.struct(
            (-F.length(F.coalesce(F.col(text_col), F.lit("")))).alias("shorter"),
            F.col(id_col).isNull().alias("no_id"),
            F.col(id_col).alias("id"),
        ).alias("best"),
    )


def updated_index(index: DataFrame, inserted: DataFrame, deleted: DataFrame, live: DataFrame) -> DataFrame:
    """The index after documents came and went; all four are rows as ``digests`` and ``fold_index`` give them.

    ``live`` are the documents that remain. Only those that share a digest with a
    deleted kept row are looked at again.
    """
    changes = index.unionByName(inserted).unionByName(deleted.withColumn("copies", -F.col("copies")))
    folded = stored(fold_index(changes), "index")
    lost = stored(folded.join(deleted.select("digest", "best").distinct(), ["digest", "best"], "left_semi"), "lost_rows")
    renewed = live.join(lost.select("digest"), "digest", "left_semi").groupBy("digest").agg(F.min("best").alias("best"))
    kept = folded.join(lost.select("digest"), "digest", "left_anti")
    return kept.unionByName(lost.drop("best").join(renewed, "digest").select(*folded.columns))


def exact_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Groups documents whose texts are equal but for white space.

    Returns one row for each input row: id, keep_id (longest original text, then
    smallest id), group_size, kept and digest. NULL texts count as empty; a NULL
    id ranks behind every other. Rows that repeat the id and text length of the
    kept row are all marked kept.
    """
    rows = stored(digests(docs, id_col, text_col), "digests")
    groups = fold_index(rows).select("digest", F.col("copies").alias("group_size"), F.col("best").alias("keep"))
    return rows.join(groups, "digest").select(
        F.col("best.id").alias("id"),
        F.col("keep.id").alias("keep_id"),
        "group_size",
        (F.col("best") == F.col("keep")).alias("kept"),
        "digest",
    )


def drop_exact_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The documents without their exact copies; all columns stay as they are.

    One row of each group of equal texts remains, also where whole rows repeat.
    """
    kept = exact_duplicates(docs, id_col, text_col).where("kept").select(row_key("id").alias("key"), "digest").distinct()
    keyed = docs.select(F.struct(*docs.columns).alias("row"), row_key(id_col).alias("key"), digest(F.col(text_col)).alias("digest"))
    matched = keyed.join(kept, ["key", "digest"], "left_semi")
    length = F.length(F.coalesce(F.col("row")[text_col], F.lit("")))
    return matched.groupBy("key", "digest").agg(F.max_by("row", length).alias("row")).select("row.*")
