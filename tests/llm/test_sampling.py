"""Importance resampling, the manifest and source mixing against plain Python, on small rows made up for the tests."""

import hashlib
import math
import random
import re
from collections import Counter, defaultdict
from zlib import crc32

import numpy as np
import pytest
from pyspark.sql import functions as F

from cabmeter.llm import importance, manifest, mixing
from cabmeter.llm.positions import running_totals

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
SCHEMA = "doc_id long, source string, lang string, n_chars long, text string, n long, row string"


def made_up_documents(n=120):
    draw = random.Random(5)
    vocabulary = ["a", "B", "word", "été", "x-y", "", "\t", "10", "w" * 90, "語"]
    rows = []
    for i in range(n):
        text = None if i % 17 == 0 else " ".join(draw.choices(vocabulary, k=draw.randrange(0, 60)))
        rows.append((i * 7 % n, draw.choice(["b", "a", None, "é"]), draw.choice(["en", "en", "en", None, "de"]), draw.choice([None, 5, 70]), text, 1, "r"))
    return rows


@pytest.fixture(scope="module")
def rows():
    return made_up_documents()


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame(rows, SCHEMA).repartition(3)


# ------------------------------------------------------------------ running totals


def test_running_totals_of_a_hot_group(spark):
    rows = spark.range(3000).select(F.when(F.col("id") % 3 > 0, "hot").alias("g"), F.col("id"), (F.col("id") % 5).alias("w"))
    found = running_totals(rows.repartition(5), [F.col("id").desc()], ["g"], F.col("w")).collect()
    sums = defaultdict(int)
    for r in sorted(found, key=lambda r: -r["id"]):
        assert r["before"] == sums[r["g"]]
        sums[r["g"]] += r["w"]
    assert len(found) == 3000
    assert running_totals(rows.limit(0), [F.col("id")], ["g"]).count() == 0


# ------------------------------------------------------------------ importance resampling


def features(text, longest):
    words = WORD.findall(re.sub("[A-Z]+", lambda m: m[0].lower(), text or ""))
    return words, [" ".join(words[i : i + n]) for n in range(1, longest + 1) for i in range(len(words) - n + 1)]


@pytest.mark.parametrize("longest", [1, 3])
def test_scores_and_ranks(spark, rows, docs, longest):
    target = ["a word 10 a word", "été", None, ""]
    found = importance.ranked(importance.weights(docs, spark.createDataFrame([(t,) for t in target], "t string"), target_text_col="t", longest=longest, buckets=97), percent=30, min_words=10)
    found = {r["row"]["doc_id"]: r for r in found.collect()}

    def buckets(texts):
        return Counter(crc32(f.encode()) % 97 for t in texts for f in features(t, longest)[1])

    own, wanted = buckets(r[4] for r in rows), buckets(target)
    gain = [math.floor(1000 * math.log((wanted[b] + 1) * (own.total() + 97) / ((own[b] + 1) * (wanted.total() + 97)))) for b in range(97)]
    score = {}
    for doc_id, *_, text, _, _ in rows:
        words, runs = features(text, longest)
        weight = sum(gain[crc32(f.encode()) % 97] for f in runs) // len(runs) if runs else 0
        share = (int(hashlib.sha256(f"2024:{doc_id}".encode()).hexdigest()[:8], 16) + 0.5) / 2**32
        row = found[doc_id]
        assert (row["n_words"], row["n_features"], row["weight"]) == (len(words), len(runs), weight)
        assert row["score"] == weight + math.floor(-1000 * math.log(-math.log(share)))
        if len(words) >= 10:
            score[doc_id] = row["score"]
    order = sorted(score, key=lambda i: (-score[i], i))[: 30 * len(score) // 100]
    assert {i: r["rank"] for i, r in found.items() if r["rank"]} == {i: n + 1 for n, i in enumerate(order)}


def test_long_texts_are_cut_at_spaces(monkeypatch):
    texts = [b"one Two  three" * 9, b"", b"x" * 50 + b" y", b"  "]
    whole = importance.features(texts, 2, 1000)
    monkeypatch.setattr(importance, "STRETCH", 16)
    assert all((a == b).all() for a, b in zip(whole, importance.features(texts, 2, 1000)))


def test_resampling_odd_tables(spark, docs):
    drawn = importance.resampled(docs, docs.limit(0), percent=100)
    assert drawn.columns == docs.columns and 0 < drawn.count() < docs.count()
    assert importance.resampled(docs.limit(0), docs).count() == 0
    nameless = spark.createDataFrame([(None, "w " * 30)] * 9 + [(1, "w " * 30)], "doc_id long, text string")
    assert importance.ranked(importance.weights(nameless, nameless), percent=50).where("rank is not null").count() == 5


# ------------------------------------------------------------------ manifest


def sha(*parts):
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def root(nodes, arity):
    while len(nodes) > 1:
        nodes = [sha(*nodes[i : i + arity]) for i in range(0, len(nodes), arity)]
    return nodes[0]


@pytest.mark.parametrize("arity, levels", [(2, 10), (3, 2)])
def test_manifest(rows, docs, arity, levels):
    columns = ["doc_id", "source", "lang", "n_chars", "text"]
    leaves = docs.withColumn("leaf", manifest.leaf(*map(F.col, columns)))
    found = manifest.proofs(leaves, "lang", "doc_id", arity=arity, levels=levels)
    found = found.withColumn("fold", manifest.folded(F.col("row.leaf"), F.col("siblings"))).withColumn("wrong", manifest.folded(F.lit("0" * 64), F.col("siblings"))).collect()
    groups = defaultdict(list)
    for r in sorted(rows, key=lambda r: r[0]):
        groups[r[2]].append(sha(*("-" if v is None else f"{len(str(v).encode())}:{v}" for v in r[:5])))
    subroots = {g: root(nodes, arity) for g, nodes in groups.items()}
    top = root([subroots[g] for g in (None, "de", "en")], arity)
    assert len(found) == len(rows)
    for r in found:
        assert r["row"]["leaf"] in groups[r["row"]["lang"]]
        assert (r["subroot"], r["root"], r["fold"]) == (subroots[r["row"]["lang"]], top, top) and r["wrong"] != top


def test_manifest_of_odd_tables(spark):
    rows = spark.createDataFrame([(1, None, "a"), (1, None, "a"), (None, None, "b")], "id long, g string, leaf string")
    found = manifest.proofs(rows, "g", "id").collect()
    assert {r["root"] for r in found} == {sha(sha("b", "a"), sha("a"))} and len(found) == 3
    alone = manifest.proofs(rows.limit(1), "g", "id").collect()
    assert [(r["subroot"], r["root"], r["siblings"]) for r in alone] == [("a", "a", [])]
    assert manifest.proofs(rows.limit(0), "g", "id").count() == 0


# ------------------------------------------------------------------ mixing


def test_targets_stop_at_their_limit(spark):
    sizes = {"a": 10, "b": 1000, "c": 1000, "d": 40, None: 0}
    table = spark.createDataFrame(list(sizes.items()), "source string, source_size long")
    found = {r["source"]: (r["source_no"], r["target"]) for r in mixing.targets(table, (5, 2, 1), 1.0, 3).collect()}
    # a and d would get more than 30 and 120 words, so b and c share the other 1,900 two to one.
    assert {k: n for k, (n, _) in found.items()} == {"a": 0, "b": 1, "c": 2, "d": 3, None: 4}
    assert {k: round(t, 6) for k, (_, t) in found.items()} == {"a": 30, "b": 1266.666667, "c": 633.333333, "d": 120, None: 0}


def test_mix(spark, rows, docs):
    mix = mixing.Mix(docs, length=8, with_text=True)
    found = {r["id"]: r for r in mix.taken().collect()}
    sizes = {r[0]: len(re.findall(r"[^\x20\x09-\x0D]+", r[4] or "")) for r in rows}
    assert {i: r["size"] for i, r in found.items()} == sizes
    by_source, target = defaultdict(int), {}
    for r in found.values():
        assert 0 <= r["taken"] <= 3 * r["size"]
        by_source[r["source"]] += r["taken"]
        target[r["source"]] = r["target"]
    assert math.isclose(sum(target.values()), sum(sizes.values()))
    assert all(abs(by_source[s] - target[s]) <= 16 for s in target)
    assert found == {r["id"]: r for r in mixing.Mix(docs.repartition(7), length=8).taken().collect()}

    # Every block is a stretch of its source's words, and all of them together hold the words taken.
    streams = defaultdict(list)
    for r in sorted(rows, key=lambda r: r[0]):
        streams[r[1]] += (r[4] or "").split()
    blocks = mix.blocks().collect()
    for r in blocks:
        assert r["text"] in {" ".join(streams[r["source"]][i : i + 8]) for i in range(0, len(streams[r["source"]]), 8)}
    assert sum(len(r["text"].split()) for r in blocks) == sum(by_source.values())


def test_mix_of_odd_tables(spark, docs):
    assert mixing.Mix(docs.limit(0)).taken().count() == 0
    rows = spark.createDataFrame([(None, None, "a b"), (None, None, "a b"), (1, "s", None), (1, "s", "")], "doc_id long, source string, text string")
    found = mixing.Mix(rows).taken().collect()
    assert sorted((r["size"], r["target"]) for r in found) == [(0, 0.0), (0, 0.0), (2, 4.0), (2, 4.0)]


def test_permutations():
    for size in (1, 2, 3, 100, 1000):
        place = np.arange(size)
        one, other = (mixing.permuted(place, size, np.full(size, key)) for key in (1, 2))
        assert sorted(one) == sorted(other) == place.tolist()
        assert size < 100 or (one != other).sum() > size // 2
