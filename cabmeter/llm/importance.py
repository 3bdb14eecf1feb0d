"""Importance resampling towards a target: documents whose words look like the target's are drawn more often.

Words and runs of words fall into buckets by their CRC-32. A bucket that is more
common in the target than in the documents has a positive gain; the mean gain of
a document's features is its weight, and seeded Gumbel noise turns the highest
scores into a draw without replacement.

Each stretch of text is scanned by an Aho-Corasick automaton over its distinct
words. A word is bounded by delimiters on both sides, so that exactly one entry
ends at each delimiter, and carries its CRC and length. CRCs of neighbouring
words compose to the CRC of a run, so runs are never spelled out.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence
from functools import partial
from itertools import chain
from zlib import crc32

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cabmeter.llm.batches import as_bytes, stored, text_slices
from cabmeter.llm.decontamination import WORD_BYTES
from cabmeter.llm.positions import running_totals

STRETCH = 2 << 20
NOISE = 1 << 32


def _append_zeros() -> list[np.ndarray]:
    """Tables that append 1, 2, 4, ... zero bytes to a CRC; each maps the four bytes of a CRC by 256 values."""
    tables = [np.array([[crc32(b"\0", value << place) ^ crc32(b"\0") for value in range(256)] for place in (0, 8, 16, 24)], np.int64)]
    while len(tables) < 31:
        tables.append(_look_up(tables[-1], tables[-1]))
    return tables


def _look_up(table: np.ndarray, crc: np.ndarray) -> np.ndarray:
    return table[0][crc & 255] ^ table[1][crc >> 8 & 255] ^ table[2][crc >> 16 & 255] ^ table[3][crc >> 24]


ZEROS = _append_zeros()


def joined_crc(first: np.ndarray, second: np.ndarray, length: np.ndarray) -> np.ndarray:
    """CRCs of joined texts from the CRCs of both parts and the byte length of the second."""
    for bit in range(int(length.max(initial=0)).bit_length()):
        first = np.where(length >> bit & 1, _look_up(ZEROS[bit], first), first)
    return first ^ second


def _stretches(text: bytes) -> Iterator[tuple[int, int]]:
    """Cuts a text that begins and ends with a space at spaces; only a single word makes a longer stretch."""
    start = 0
    while start < len(text) - 1:
        end = text.rfind(b" ", start + 1, start + STRETCH)
        end = end if end > 0 else text.find(b" ", start + 1)
        yield start, end + 1
        start = end


def scan(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(text number, CRC, length) of every word of the texts in order."""
    plain = [t.translate(WORD_BYTES) for t in texts]
    text = b" " + b" ".join(plain) + b" "
    found = [np.empty((0, 2), np.int64)]
    for start, end in _stretches(text):
        part = text[start:end]
        words = sorted(set(part.split()))
        if len(part) > STRETCH:
            found.append(np.array([[end - 1, crc32(w) | len(w) << 32] for w in words]))
        elif words:
            lexicon = ahocorasick.Automaton()
            for word in words:
                lexicon.add_word(f" {word.decode('latin-1')} ", crc32(word) | len(word) << 32)
            lexicon.make_automaton()
            hits = np.fromiter(chain.from_iterable(lexicon.iter(part.decode("latin-1"))), np.int64).reshape(-1, 2)
            found.append(hits + [start, 0])
    ends, marks = np.concatenate(found).T
    return np.searchsorted(np.cumsum([len(t) + 1 for t in plain]), ends), marks & NOISE - 1, marks >> 32


def features(texts: list[bytes], longest: int, buckets: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The words of each text, and the (text number, bucket) of every run of 1 to ``longest`` words."""
    owner, word, length = scan(texts)
    owners, crcs = [owner], [word]
    if longest > 1:
        spaced = joined_crc(np.full_like(word, crc32(b" ")), word, length)
    for size in range(2, longest + 1):
        inside = owner[size - 1 :] == owner[: len(owner) - size + 1]
        run = joined_crc(crcs[-1][: len(inside)], spaced[size - 1 :], length[size - 1 :] + 1)
        owners.append(np.where(inside, owner[size - 1 :], -1))
        crcs.append(run)
    owners, crcs = np.concatenate(owners), np.concatenate(crcs)
    return np.bincount(owner, minlength=len(texts)), owners[owners >= 0], crcs[owners >= 0] % buckets


def _packed(buckets: int) -> np.dtype:
    return np.dtype("<u2" if buckets <= 1 << 16 else "<u4")


def _features(batches: Iterator[pa.RecordBatch], longest: int, buckets: int) -> Iterator[pa.RecordBatch]:
    for part in text_slices(batches, "text"):
        words, owner, found = features(as_bytes(part.column("text")), longest, buckets)
        found = found[np.argsort(owner, kind="stable")].astype(_packed(buckets))
        ends = np.cumsum(np.bincount(owner, minlength=len(words)))
        packed = pa.array([found[a:b].tobytes() for a, b in zip([0, *ends], ends)], pa.binary())
        yield pa.RecordBatch.from_arrays([part.column("row"), pa.array(words), packed], ["row", "n_words", "buckets"])


def bucketed(texts: DataFrame, text_col: str, keep: Sequence[str], longest: int, buckets: int) -> DataFrame:
    """Stores the ``keep`` columns of each text as the struct ``row`` with n_words and its packed buckets."""
    rows = texts.select(F.struct(*keep).alias("row"), F.col(text_col).alias("text"))
    schema = rows.select("row", F.lit(0).cast("long").alias("n_words"), F.lit(b"").alias("buckets")).schema
    return stored(rows.mapInArrow(partial(_features, longest=longest, buckets=buckets), schema), "features")


def _count(batches: Iterator[pa.RecordBatch], buckets: int) -> Iterator[pa.RecordBatch]:
    total = np.zeros(buckets, np.int64)
    for part in text_slices(batches, "buckets"):
        total += np.bincount(np.frombuffer(b"".join(as_bytes(part.column("buckets"))), _packed(buckets)), minlength=buckets)
    seen = np.flatnonzero(total)
    yield pa.RecordBatch.from_pydict({"bucket": seen, "n": total[seen]})


def bucket_counts(found: DataFrame, buckets: int) -> np.ndarray:
    """How many features of all texts fall into each bucket."""
    counted = found.select("buckets").mapInArrow(partial(_count, buckets=buckets), "bucket long, n long")
    total = np.zeros(buckets, np.int64)
    for row in counted.groupBy("bucket").agg(F.sum("n").alias("n")).collect():
        total[row["bucket"]] = row["n"]
    return total


def gains(docs: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Thousandths of the log ratio of each bucket's smoothed share in the target and in the documents, rounded down."""
    buckets, all_docs, all_target = len(docs), int(docs.sum()), int(target.sum())
    shares = (((t + 1) * (all_docs + buckets), (s + 1) * (all_target + buckets)) for s, t in zip(docs.tolist(), target.tolist()))
    return np.array([math.floor(1000 * math.log(t / s)) for t, s in shares], np.int64)


def _weigh(batches: Iterator[pa.RecordBatch], gain) -> Iterator[pa.RecordBatch]:
    kind = _packed(len(gain.value))
    for part in text_slices(batches, "buckets"):
        packed = as_bytes(part.column("buckets"))
        n = np.array([len(p) // kind.itemsize for p in packed], np.int64)
        total = np.append(0, np.cumsum(gain.value[np.frombuffer(b"".join(packed), kind)]))
        ends = np.cumsum(n)
        weight = (total[ends] - total[ends - n]) // np.maximum(n, 1)
        yield pa.RecordBatch.from_arrays([part.column("row"), part.column("n_words"), pa.array(n), pa.array(weight)], ["row", "n_words", "n_features", "weight"])


def weights(
    docs: DataFrame,
    target: DataFrame,
    text_col: str = "text",
    target_text_col: str = "text",
    keep: Sequence[str] | None = None,
    longest: int = 1,
    buckets: int = 10_000,
) -> DataFrame:
    """Returns each document's ``keep`` columns (all, if not given) as the struct ``row``, with n_words, n_features and weight.

    Words are runs of ASCII letters (lower-cased), digits and non-ASCII
    characters; features are all runs of 1 to ``longest`` words. A text without
    words, NULL included, has weight 0. All texts of both tables are counted; an
    empty target favours rare words. Texts are scanned once, as their buckets are
    stored for the second pass.
    """
    found = bucketed(docs, text_col, keep or docs.columns, longest, buckets)
    wanted = bucketed(target, target_text_col, [target_text_col], longest, buckets)
    gain = docs.sparkSession.sparkContext.broadcast(gains(bucket_counts(found, buckets), bucket_counts(wanted, buckets)))
    schema = found.drop("buckets").withColumns({c: F.lit(0).cast("long") for c in ("n_features", "weight")}).schema
    return found.mapInArrow(partial(_weigh, gain=gain), schema)


def ranked(weighted: DataFrame, id_col: str = "doc_id", percent: int = 10, min_words: int = 20, seed: int = 2024) -> DataFrame:
    """Adds score and rank to the rows of ``weights``.

    The highest scores make up ``percent`` of the documents with ``min_words``
    words or more; they are drawn and ranked from 1, ties by smaller id. All
    others have a NULL rank. Noise depends on seed and id alone, so a rerun draws
    the same documents; rows without an id share theirs and come last among ties.
    """
    name = F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("row")[id_col].cast("string"), F.lit("null")))
    share = (F.conv(F.substring(F.sha2(name, 256), 1, 8), 16, 10).cast("double") + 0.5) / float(NOISE)
    scored = stored(weighted.withColumn("score", F.col("weight") + F.floor(-1000 * F.log(-F.log(share)))), "scored")
    allowed = F.col("n_words") >= min_words
    wanted = percent * scored.where(allowed).count() // 100
    placed = running_totals(scored, [allowed.desc(), F.col("score").desc(), F.col("row")[id_col].asc_nulls_last()])
    return placed.select(*scored.columns, F.when(allowed & (F.col("before") < wanted), F.col("before") + 1).alias("rank"))


def resampled(docs: DataFrame, target: DataFrame, id_col: str = "doc_id", percent: int = 10, **options) -> DataFrame:
    """The drawn documents with all their columns."""
    return ranked(weights(docs, target, **options), id_col, percent).where(F.col("rank").isNotNull()).select("row.*")
