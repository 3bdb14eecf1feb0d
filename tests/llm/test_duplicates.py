import hashlib
import math
import random
import re
from collections import Counter, defaultdict
from functools import partial

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

from cabmeter.llm import exact_dedup, simhash_dedup, substring_dedup
from cabmeter.llm.components import components

SCHEMA = "doc_id long, text string, id string, digest string, row int, key int"


def words(seed, n):
    r = random.Random(seed)
    return [r.choice("alpha Beta gamma. delta é ünder 日本 x".split()) + str(r.randrange(60)) for _ in range(n)]


@pytest.fixture(scope="module")
def rows():
    """Made-up texts with copies, near copies, shared passages and odd rows."""
    base, passage = words(1, 300), words(2, 70)
    near = [*base[:150], "changed", *base[151:]]
    texts = [" ".join(base), "  ".join(base) + "\n", " ".join(near), " ".join(near), None, "", " \t\n", "one", "ONE", "one two three"]
    texts += [" ".join([*words(i, 40), *passage, *words(i + 50, 30)]) for i in range(10, 16)]
    texts += [" ".join(words(3, 49)), " ".join(words(3, 50)), " ".join(words(3, 50)), "z" * 50_000]
    return [(100 - i, t, "c", "c", i, None) for i, t in enumerate(texts)]


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame(rows, SCHEMA).repartition(3)


def split(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def test_exact_duplicates(docs, rows):
    groups = defaultdict(list)
    for doc_id, text, *_ in rows:
        groups["".join(split(text))].append((-len(text or ""), doc_id))
    got = {r["id"]: r for r in exact_dedup.exact_duplicates(docs).collect()}
    for text, members in groups.items():
        for _, doc_id in members:
            row = got[doc_id]
            assert (row["keep_id"], row["group_size"], row["kept"]) == (min(members)[1], len(members), doc_id == min(members)[1])
            assert bytes(row["digest"]) == hashlib.sha256(text.encode()).digest()
    kept = exact_dedup.drop_exact_duplicates(docs)
    assert kept.columns == docs.columns
    assert sorted(r["doc_id"] for r in kept.collect()) == sorted(min(m)[1] for m in groups.values())


def test_repeated_rows_leave_one(spark):
    twice = spark.createDataFrame([(1, "a b"), (1, "a b"), (None, "a b"), (None, "c"), (None, "c")], "doc_id long, text string")
    assert sorted(r["text"] for r in exact_dedup.drop_exact_duplicates(twice).collect()) == ["a b", "c"]
    assert {r["keep_id"] for r in exact_dedup.exact_duplicates(twice).where("group_size = 3").collect()} == {1}


def test_a_null_text_that_stays_keeps_its_row(spark):
    docs = spark.createDataFrame([(5, None), (6, ""), (7, "a")], "doc_id long, text string")
    assert sorted(map(tuple, exact_dedup.drop_exact_duplicates(docs).collect())) == [(5, None), (7, "a")]


def test_cuckoo_index_grows_and_forgets():
    keys = [hashlib.sha256(str(i).encode()).digest() for i in range(5000)]
    index = exact_dedup.CuckooIndex(8)
    for i, key in enumerate(keys):
        index.put(key, i)
    assert len(index) == 5000 and all(index.get(k) == i for i, k in enumerate(keys))
    assert all(index.delete(k) for k in keys[::2]) and not index.delete(keys[0])
    assert [index.get(k) for k in keys] == [None if i % 2 == 0 else i for i in range(5000)]


def test_index_is_maintained_by_signed_changes(spark):
    docs = spark.createDataFrame([(1, "a"), (2, "a"), (3, "b")], "doc_id long, text string")
    rows = exact_dedup.digests(docs, "doc_id", "text")
    gone = exact_dedup.digests(docs.where("doc_id != 1"), "doc_id", "text").withColumn("copies", -F.col("copies"))
    live = exact_dedup.fold_index(exact_dedup.fold_index(rows).unionByName(gone)).collect()
    assert [(bytes(r["digest"]), r["copies"]) for r in live] == [(hashlib.sha256(b"a").digest(), 1)]


def brute_print(text):
    low = [w.translate(str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")) for w in split(text)]
    shingles = [" ".join(low[i : i + 4]) for i in range(max(1, len(low) - 3))] if low else []
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def test_near_duplicates(docs, rows):
    prints = {doc_id: brute_print(text) for doc_id, text, *_ in rows}
    root = {i: i for i in prints}
    for _ in prints:
        for a in prints:
            root[a] = min(root[b] for b in prints if (prints[a] ^ prints[b]).bit_count() <= 4)
    got = {r["id"]: (r["print"] % 2**64, r["component_id"]) for r in simhash_dedup.near_duplicates(docs).collect()}
    assert got == {i: (prints[i], root[i]) for i in prints}
    kept = simhash_dedup.drop_near_duplicates(docs)
    assert kept.columns == docs.columns and sorted(r["doc_id"] for r in kept.collect()) == sorted(set(root.values()))


def test_near_duplicates_without_unique_ids(spark):
    texts = [" ".join(words(seed, 80)) for seed in range(20, 26)]
    rows = [(None, texts[0]), (None, texts[1]), (None, texts[1]), (7, texts[2]), (7, texts[3]), (7, texts[3]), (None, texts[4]), (9, texts[4]), (None, texts[5]), (None, texts[5] + "\n")]
    kept = simhash_dedup.drop_near_duplicates(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted(r["text"].strip() for r in kept) == sorted(texts)
    assert sorted(r["doc_id"] or 0 for r in kept) == [0, 0, 0, 7, 7, 9]


def test_every_close_pair_of_fingerprints_is_linked(spark):
    r = random.Random(5)
    prints = []
    for _ in range(60):
        one = r.getrandbits(64)
        prints += [one, *(one ^ sum(1 << b for b in r.sample(range(64), n)) for n in (1, 2, 3, 4, 4, 5, 6))]
    signed = [p - 2**64 if p >= 2**63 else p for p in prints]
    found = components(simhash_dedup.links(spark.createDataFrame([(p,) for p in signed], "print long"), 4))
    root = {x["node"]: x["root"] for x in found.collect()}
    for a, p in zip(signed, prints):
        for b, q in zip(signed, prints):
            if 0 < (p ^ q).bit_count() <= 4:
                assert root[a] == root[b]


def test_components_of_a_long_chain(spark):
    edges = spark.createDataFrame([(i, i + 1) for i in range(40)] + [(100, 101), (7, 7)], "u long, v long")
    assert {r["node"]: r["root"] for r in components(edges).collect()} == {**dict.fromkeys(range(41), 0), 100: 100, 101: 100}


def without_passages(texts, length):
    """(id, number of words, kept words) of (id, text) rows, by comparing every window with every other."""
    first, rows = {}, [(math.inf if doc_id is None else doc_id, split(text)) for doc_id, text in texts]
    for rank, own in rows:
        for i in range(len(own) - length + 1):
            window = tuple(own[i : i + length])
            first[window] = min(rank, first.get(window, rank))
    for (doc_id, _), (rank, own) in zip(texts, rows):
        stay = [True] * len(own)
        for i in range(len(own) - length + 1):
            if first[tuple(own[i : i + length])] < rank:
                stay[i : i + length] = [False] * length
        yield doc_id, len(own), " ".join(w for w, s in zip(own, stay) if s)


@pytest.mark.parametrize("length", [5, 50])
def test_repeated_passages(docs, rows, length):
    got = substring_dedup.without_repeats(docs, length=length).collect()
    wanted = Counter(without_passages([(doc_id, text) for doc_id, text, *_ in rows], length))
    assert Counter((r["id"], r["n_words"], r["kept"]) for r in got) == wanted
    assert all(r["n_removed"] == r["n_words"] - len(r["kept"].split()) for r in got)


def test_a_common_phrase_fills_no_cell(spark, monkeypatch):
    monkeypatch.setattr(substring_dedup, "SAMPLED", 1)
    phrase, passage = words(1, 20), words(2, 60)
    texts = [(None if i % 3 == 0 else i, " ".join([*words(i + 100, 60), *phrase, *words(i + 900, 60), *(passage if i % 9 == 0 else [])])) for i in range(200)]
    texts += texts[:9]
    docs = spark.createDataFrame(texts, "id long, text string").repartition(4)
    keyed = docs.select(F.coalesce("id", F.lit(substring_dedup.LAST)).alias("id"), F.xxhash64("text").alias("key"), "text")

    def sizes(hot):
        seeds = keyed.mapInArrow(partial(substring_dedup._seed, length=50, cells=64, hot=hot), substring_dedup.RUNS)
        return sorted(r[1] for r in seeds.where("cell >= 0").groupBy("cell").agg(F.sum(F.length("windows"))).collect())

    before, after = sizes(np.empty(0, np.int64)), sizes(substring_dedup.overloaded(keyed, 50, 64))
    assert before[-1] > 10 * before[len(before) // 2] and after[-1] < 5 * after[len(after) // 2]
    assert sum(before) == sum(after)
    got = Counter((r["id"], r["n_words"], r["kept"]) for r in substring_dedup.without_repeats(docs.withColumnRenamed("id", "doc_id")).collect())
    assert got == Counter(without_passages(texts, 50))


def test_every_copy_of_an_earlier_passage_goes(spark):
    passage, own, other = (" ".join(words(seed, n)) for seed, n in ((2, 60), (4, 30), (5, 30)))
    texts = [(1, passage), (2, f"{passage} {own} {passage}"), (None, f"{other} {passage}"), (None, f"{passage} {other}")]
    # One partition for each document: the earlier one is not seen where a later one is cut into windows.
    docs = spark.createDataFrame(spark.sparkContext.parallelize(texts, len(texts)), "doc_id long, text string")
    got = substring_dedup.without_repeats(docs).collect()
    assert sorted((r["id"] or 9, r["n_removed"], r["kept"]) for r in got) == [(1, 0, passage), (2, 120, own), (9, 60, other), (9, 60, other)]


def test_empty_tables(spark):
    none = spark.createDataFrame([], "doc_id long, text string")
    assert exact_dedup.exact_duplicates(none).count() == 0
    assert simhash_dedup.near_duplicates(none).count() == 0
    assert substring_dedup.without_repeats(none).count() == 0


def test_ids_may_be_text(spark, docs, rows):
    named = docs.select(F.concat(F.lit("doc-"), F.lpad(F.col("doc_id").cast("string"), 4, "0")).alias("doc_id"), "text")
    for job in (exact_dedup.exact_duplicates, simhash_dedup.near_duplicates, substring_dedup.without_repeats):
        by_number, by_name = job(docs).collect(), job(named).collect()
        as_name = lambda v: f"doc-{v:04}" if isinstance(v, int) else v
        ids = [c for c in by_number[0].asDict() if c in ("id", "keep_id", "component_id")]
        wanted = {as_name(r["id"]): {c: as_name(r[c]) if c in ids else r[c] for c in r.asDict()} for r in by_number}
        assert {r["id"]: r.asDict() for r in by_name} == wanted
    assert exact_dedup.drop_exact_duplicates(named).count() == exact_dedup.drop_exact_duplicates(docs).count()
    assert simhash_dedup.drop_near_duplicates(named).count() == simhash_dedup.drop_near_duplicates(docs).count()


def test_index_names_another_row_when_the_kept_one_goes(spark):
    def rows(*texts):
        return exact_dedup.digests(spark.createDataFrame(texts, "doc_id long, text string"), "doc_id", "text")

    first = [(1, "a b "), (2, "ab"), (3, "ab"), (4, "c"), (5, "d"), (6, "d")]
    index = exact_dedup.fold_index(rows(*first))
    found = exact_dedup.updated_index(index, rows((7, "ab"), (8, "e")), rows((1, "a b "), (4, "c"), (6, "d")), rows((2, "ab"), (3, "ab"), (5, "d"), (7, "ab"), (8, "e")))
    assert sorted((r["best"]["id"], r["copies"]) for r in found.collect()) == [(2, 3), (5, 1), (8, 1)]
