"""Merkle manifest of a dataset: one digest for all rows, and for each row the siblings that prove it.

Rows of a group are ranked and form the leaves of a tree; the roots of all
groups, in order, form the tree above. Ranks are written as digits, one for each
level. Within a block of leaves the digits are grouped away one after the other,
and every node nests the structs of its children, so that a block ends up as one
row. From there the siblings are handed down level by level, and one explode
turns the block into its rows again. One shuffle brings a block together; the
roots of blocks form the next tier in the same way, so no row ever holds more
than one block.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cabmeter.llm.batches import partitions, stored
from cabmeter.llm.positions import running_totals

#: Levels that one block spans: 1,024 leaves where nodes have two children.
LEVELS = 10
PATH = "array<struct<before:string,after:string>>"


def digest(*parts: Column) -> Column:
    """Lowercase hex SHA-256 of joined texts."""
    return F.sha2(F.concat(*parts), 256)


def leaf(*values: Column) -> Column:
    """Digest of a row's values: each ``-`` if NULL, else its UTF-8 byte count, a colon and the value as text."""
    texts = [v.cast("string") for v in values]
    return digest(*(F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts))


def _digit(rank: Column, level: int, arity: int) -> Column:
    return F.pmod(F.floor(rank / arity**level), F.lit(arity))


def _blocks(nodes: DataFrame, arity: int, levels: int) -> DataFrame:
    """One row for each block: group, n, block, hash and the nested ``kids`` below it.

    A level joins nodes only where the group still has several; else the lone node moves up as it is.
    """
    rank = F.col("rank")
    digits = {f"d{level}": _digit(rank, level, arity) for level in range(levels)}
    block = F.floor(rank / arity**levels).cast("long")
    rolled = nodes.select("group", "n", block.alias("block"), *(d.alias(c) for c, d in digits.items()), "hash", "row")
    rolled = rolled.repartition(partitions(nodes), "group", "block").withColumnRenamed("row", "kids")
    for level in range(levels):
        above = [f"d{i}" for i in range(level + 1, levels)]
        kids = F.array_sort(F.collect_list(F.struct(f"d{level}", "hash", "kids")), lambda a, b: (a[f"d{level}"] - b[f"d{level}"]).cast("int"))
        grouped = rolled.groupBy("group", "n", "block", *above).agg(kids.alias("kids"))
        joined = F.when(F.col("n") > arity**level, digest(F.array_join("kids.hash", ""))).otherwise(F.col("kids")[0]["hash"])
        rolled = grouped.withColumn("hash", joined)
    return rolled


def _handed_down(nodes: Column, level: int, arity: int) -> Column:
    """The children of all nodes, each with the siblings on its way to the root."""

    def children(node: Column) -> Column:
        hashes = node["kids"]["hash"]

        def child(kid: Column, place: Column) -> Column:
            sides = F.struct(
                F.array_join(F.slice(hashes, F.lit(1), place), "").alias("before"),
                F.array_join(F.slice(hashes, place + 2, F.lit(arity)), "").alias("after"),
            )
            path = F.when(F.col("n") > arity**level, F.concat(F.array(sides), node["path"])).otherwise(node["path"])
            return F.struct(kid["kids"].alias("kids"), path.alias("path"))

        return F.transform(node["kids"], child)

    return F.flatten(F.transform(nodes, children))


def _proofs(nodes: DataFrame, arity: int, levels: int) -> DataFrame:
    """(group, row, root, path) for nodes (group, n, rank, hash, row); ``n`` counts the nodes of a group."""
    blocks = stored(_blocks(nodes, arity, levels), "blocks")
    if blocks.where("block > 0").isEmpty():
        tops = blocks.select("*", F.col("hash").alias("root"), F.array().cast(PATH).alias("path"))
    else:
        parents = blocks.select("group", F.ceil(F.col("n") / arity**levels).alias("n"), F.col("block").alias("rank"), "hash", F.struct("block").alias("row"))
        above = stored(_proofs(parents, arity, levels).select(F.col("group").alias("_group"), F.col("row.block").alias("_block"), "root", "path"), "block_proofs")
        tops = blocks.join(above, blocks["group"].eqNullSafe(above["_group"]) & (blocks["block"] == above["_block"]))
    found = F.array(F.struct("kids", "path"))
    for level in reversed(range(levels)):
        found = _handed_down(found, level, arity)
    return tops.select("group", "root", F.explode(found).alias("leaf")).select("group", F.col("leaf.kids").alias("row"), "root", "leaf.path")


def _ranked(rows: DataFrame, order: list[Column], keys: list[str]) -> DataFrame:
    """Adds each row's rank and the size of its group."""
    placed = running_totals(rows, order, keys).withColumnRenamed("before", "rank").drop("size")
    if not keys:
        return placed.withColumn("n", F.lit(placed.count()))
    sizes = stored(placed.groupBy(*(F.col(k).alias(f"_{k}") for k in keys)).agg(F.count(F.lit(1)).alias("n")), "group_sizes")
    match = [placed[k].eqNullSafe(sizes[f"_{k}"]) for k in keys]
    return placed.join(sizes, match).drop(*(f"_{k}" for k in keys))


def proofs(leaves: DataFrame, group_col: str, order_col: str, leaf_col: str = "leaf", arity: int = 2, levels: int = LEVELS) -> DataFrame:
    """Returns each row as the struct ``row`` with subroot, root and siblings.

    ``siblings`` holds, level by level from the leaf to the root, the joined
    digests before and after the node on the way; ``folded`` recomputes the root
    from them. Rows of a group are ordered by ``order_col`` (NULL first), then by
    digest; groups by name, NULL first. Rows that tie in both are equal leaves. An
    empty table has no rows and no root.
    """
    rows = leaves.select(F.struct(*leaves.columns).alias("row"), F.col(group_col).alias("group"), F.col(leaf_col).alias("hash"))
    rows = stored(rows, "leaves")
    ranked = _ranked(rows, [F.col("row")[order_col].asc_nulls_first(), F.col("hash")], ["group"])
    found = stored(_proofs(ranked, arity, levels), "proofs")
    roots = stored(found.select(F.struct("group").alias("row"), F.col("root").alias("hash")).distinct(), "subroots")
    above = _ranked(roots, [F.col("row.group").asc_nulls_first()], []).withColumn("group", F.lit(0))
    above = stored(_proofs(above, arity, levels).select(F.col("row.group").alias("_group"), F.col("root").alias("top"), F.col("path").alias("last")), "root_proofs")
    return found.join(above, found["group"].eqNullSafe(above["_group"])).select(
        "row", F.col("root").alias("subroot"), F.col("top").alias("root"), F.concat("path", "last").alias("siblings")
    )


def folded(leaf_hash: Column, siblings: Column) -> Column:
    """The root that follows from a leaf's digest and its siblings."""
    return F.aggregate(siblings, leaf_hash, lambda found, side: digest(side["before"], found, side["after"]))
