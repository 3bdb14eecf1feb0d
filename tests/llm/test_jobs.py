"""Columns that the jobs derive from their operators, over whole tables of a data folder."""

import hashlib
import re
from collections import Counter
from zlib import crc32

import pytest
import xxhash
from pyspark.sql import functions as F

import corpus_pipeline
from cabmeter.llm import jobs, language_id, main_text, quality
from test_duplicates import split, without_passages
from test_texts import brute_hits


def sha(text):
    return hashlib.sha256(text.encode()).hexdigest()


@pytest.fixture(scope="module")
def folder(data_root):
    return f"{data_root}/sf0.001"


@pytest.fixture(scope="module")
def texts(spark, folder):
    return {r["doc_id"]: r["text"] for r in jobs.table(spark, folder, "documents").collect()}


def results(job, spark, folder):
    return {r["doc_id"]: r for r in job(spark, folder).collect()}


def test_benchmark_leaks(spark, folder, texts):
    windows = {}
    for item, text in jobs.table(spark, folder, "benchmark").select("item_id", "text").collect():
        own = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        for i in range(max(1, len(own) - 9) if own else 0):
            windows.setdefault(tuple(own[i : i + 10]), set()).add(item)
    found = results(jobs.benchmark_leaks, spark, folder)
    hit = [i for i, r in found.items() if r["contaminated"]]
    assert found.keys() == texts.keys() and hit
    for i in [*hit[:15], *list(texts)[:15]]:
        n_words, places, items = brute_hits(texts[i], windows)
        names = sha(",".join(sorted(map(str, items))))
        assert tuple(found[i])[1:] == (n_words, len(places), len(items), names, bool(places))


def test_repeated_passages(spark, folder, texts):
    found = results(jobs.repeated_passages, spark, folder)
    for i, n_words, kept in without_passages(list(texts.items()), 50):
        assert (found[i]["n_words"], found[i]["n_removed"], found[i]["kept_sha256"]) == (n_words, n_words - len(kept.split()), sha(kept))


def test_fingerprints(spark, folder, texts):
    found = results(jobs.near_duplicates, spark, folder)
    for i, text in list(texts.items())[:40]:
        words = split(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        shingles = [" ".join(words[j : j + 4]) for j in range(max(1, len(words) - 3))] if words else []
        hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
        assert int(found[i]["fingerprint"], 16) == sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def test_exact_duplicates(spark, folder, texts):
    plain = {i: "".join(split(text)) for i, text in texts.items()}
    sizes = Counter(plain.values())
    for i, row in results(jobs.exact_duplicates, spark, folder).items():
        assert (row["text_sha256"], row["group_size"], row["kept"]) == (sha(plain[i]), sizes[plain[i]], i == row["keep_id"])


def test_altered_documents_fail_their_proof(spark, folder, texts):
    found = results(jobs.manifest_proofs, spark, folder)
    assert found.keys() == texts.keys() and len({r["root"] for r in found.values()}) == 1
    assert {i for i, r in found.items() if not r["verified"]} == {i for i in texts if crc32(str(i).encode()) % 7 == 0}


def test_mix_and_draw(spark, folder, texts):
    mix, drawn = results(jobs.source_mix, spark, folder), results(jobs.importance_draw, spark, folder)
    assert {i: r["size"] for i, r in mix.items()} == {i: len(split(text)) for i, text in texts.items()}
    ranks = [r["rank"] for r in drawn.values() if r["rank"]]
    assert sorted(ranks) == list(range(1, len(ranks) + 1))
    assert len(ranks) == sum(r["n_features"] >= 20 for r in drawn.values()) * 10 // 100


def test_empty_tables(spark, folder):
    docs = jobs.table(spark, folder, "documents").limit(0)
    for _, stage in corpus_pipeline.STAGES:
        assert stage(spark, docs, folder).count() == 0
    assert main_text.main_texts(jobs.table(spark, folder, "pages").limit(0)).count() == 0
    assert quality.scores(docs, quality.train(docs, jobs.table(spark, folder, "labels").limit(0))).count() == 0
    assert language_id.languages(docs, language_id.train(docs)).count() == 0
    odd = spark.createDataFrame([(1, "m²"), (2, "½ 12"), (3, "²")], "doc_id long, text string").withColumn("lang", F.lit("en"))
    found = {r["id"]: r["lang_pred"] for r in language_id.languages(odd, language_id.train(odd)).collect()}
    assert found == {1: "en", 2: "und", 3: "und"}
