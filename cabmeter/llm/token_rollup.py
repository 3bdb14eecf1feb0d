"""Token totals by source, language and tokenizer version, kept up to date by signed deltas.

A batch of changes is folded into a few additive rows and written as one
partition of a log; the totals are the sum over the log. Writing a batch again
replaces its partition, so a job that is run twice counts once.
"""

from __future__ import annotations

import base64
import os
from collections.abc import Iterator
from functools import cache, partial

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cabmeter.llm.batches import text_slices

RANKS = "byte_bpe_50k.tiktoken"
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
KEYS = ["source", "lang", "tokenizer"]
SUMS = ["documents", "tokens", "characters"]
LOG = "source string, lang string, tokenizer string, documents long, tokens long, characters long, batch string"


@cache
def _encoding(ranks: bytes):
    import tiktoken

    table = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, ranks.splitlines())}
    return tiktoken.Encoding("ranks", pat_str=PATTERN, mergeable_ranks=table, special_tokens={})


def _count(batches: Iterator[pa.RecordBatch], ranks) -> Iterator[pa.RecordBatch]:
    encoding = _encoding(ranks.value)
    for part in text_slices(batches, "text"):
        counts = [len(encoding.encode_ordinary(t or "")) for t in part.column("text").to_pylist()]
        columns = {name: part.column(name) for name in part.schema.names if name != "text"}
        yield pa.RecordBatch.from_pydict(columns | {"tokens": pa.array(counts, pa.int64())})


def token_counts(docs: DataFrame, tokenizer: str, ranks: bytes | None = None, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(id, source, lang, characters, tokens, tokenizer) of each document; NULL texts have no tokens."""
    if ranks is None:
        with open(os.path.join(os.environ["TOKENIZER_DIR"], RANKS), "rb") as f:
            ranks = f.read()
    shared = docs.sparkSession.sparkContext.broadcast(ranks)
    rows = docs.select(
        F.col(id_col).alias("id"), "source", "lang", F.coalesce(F.length(text_col), F.lit(0)).cast("long").alias("characters"), F.col(text_col).alias("text")
    )
    schema = rows.drop("text").withColumn("tokens", F.lit(0).cast("long")).schema
    return rows.mapInArrow(partial(_count, ranks=shared), schema).withColumn("tokenizer", F.lit(tokenizer))


def inserted(counts: DataFrame) -> DataFrame:
    """Changes that add documents."""
    return counts.withColumn("sign", F.lit(1))


def deleted(counts: DataFrame) -> DataFrame:
    """Changes that take documents out, given the counts they were added with."""
    return counts.withColumn("sign", F.lit(-1))


def revised(before: DataFrame, after: DataFrame) -> DataFrame:
    """Changes that replace earlier counts: the old row goes, the new one comes."""
    return deleted(before).unionByName(inserted(after))


def commit(changes: DataFrame, log: str, batch: str) -> None:
    """Adds one batch of signed changes to the log; the same batch name replaces what it wrote before.

    NULL sources, languages and versions are groups of their own. A batch
    without changes still replaces its earlier rows.
    """
    spark = changes.sparkSession
    signed = [F.coalesce(F.sum(F.col("sign") * value), F.lit(0)).cast("long").alias(name) for name, value in zip(SUMS, (F.lit(1), F.col("tokens"), F.col("characters")))]
    rows = changes.groupBy(*KEYS).agg(*signed)
    # A row of zeros marks the batch, so that an empty one has a partition to write.
    mark = spark.range(1).select(*(F.lit(None).cast("string").alias(k) for k in KEYS), *(F.lit(0).cast("long").alias(s) for s in SUMS))
    both = rows.unionByName(mark).withColumn("batch", F.lit(batch))
    both.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("batch").parquet(log)


def totals(spark: SparkSession, log: str) -> DataFrame:
    """Current totals by source, language and tokenizer version; groups without documents are left out."""
    rows = spark.read.schema(LOG).parquet(log)
    return rows.groupBy(*KEYS).agg(*(F.sum(s).alias(s) for s in SUMS)).where(" or ".join(f"{s} != 0" for s in SUMS))
