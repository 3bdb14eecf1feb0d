import os
import random
import re

import pytest
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from cabmeter.llm import decontamination, jobs, language_id, pieces, quality, token_rollup


def test_pieces_equal_the_library(spark):
    r = random.Random(1)
    # Made-up texts with odd white space, scripts, control characters and long words.
    texts = [None, "", " ", "  a  b ", "\n\n x\t\ty", "ab" * 700 + " " * 300 + "z", "日本語 한국어 🤗 ▁▁x\x00", "<s></s><0x0A>", "é́ 　"]
    texts += ["".join(r.choice("abcde  \n\t.,;'éñ日🤗▁THE") for _ in range(r.choice([5, 50, 700]))) for _ in range(200)]
    docs = spark.createDataFrame(list(enumerate(texts)), "ids long, text string")
    library = SentencePieceProcessor(model_file=os.path.join(os.environ["TOKENIZER_DIR"], pieces.MODEL))
    for row in pieces.decode(pieces.encode(docs)).collect():
        want = [*library.encode(texts[row["row"]["ids"]] or ""), library.eos_id()]
        assert row["ids"] == want and row["decoded"] == library.decode(want)
    assert pieces.decode(pieces.encode(docs.limit(0))).count() == 0


def brute_hits(text, windows):
    found = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    hit, items = set(), set()
    for window, owners in windows.items():
        for i in range(len(found) - len(window) + 1):
            if tuple(found[i : i + len(window)]) == window:
                hit.update(range(i, i + len(window)))
                items |= owners
    return len(found), hit, items


@pytest.mark.parametrize("block_bytes", [1 << 20, 60])
def test_benchmark_hits(spark, block_bytes):
    r = random.Random(2)
    names = "the of Red blue9 é-x ünd so".split()
    item = lambda n: " ".join(r.choice(names) + r.choice(["", ",", "7"]) for _ in range(n))
    items = [(i, item(n)) for i, n in enumerate([14, 10, 9, 4, 25, 12])] + [(6, None), (7, "?!"), (8, item(11)), (None, "so")]
    items.append((20, items[0][1]))
    texts = [None, "", "..."] + [" ".join([item(40), r.choice(items[:6])[1], item(600)]) for _ in range(12)]
    docs = spark.createDataFrame([(i, t, 1) for i, t in enumerate(texts)], "doc_id long, text string, hits int")
    windows = {}
    for name, text in items:
        own = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").lower())
        for i in range(max(1, len(own) - 9) if own and name is not None else 0):
            windows.setdefault(tuple(own[i : i + 10]), set()).add(name)
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    clean = []
    for row in decontamination.benchmark_hits(docs, benchmark, pattern_bytes=block_bytes).collect():
        n_words, hit, owners = brute_hits(row["row"]["text"], windows)
        assert row["n_words"] == n_words and set(row["item_ids"]) == owners
        assert {w for h in row["hits"] for w in range(h["start"], h["end"])} == hit
        clean += [row["row"]["doc_id"]] if not hit else []
    kept = decontamination.drop_contaminated(docs, benchmark)
    assert kept.columns == docs.columns and sorted(x["doc_id"] for x in kept.collect()) == sorted(clean)
    assert decontamination.drop_contaminated(docs, benchmark.limit(0)).count() == len(texts)


# Made-up prose in two invented languages, and the same with marks after every word.
NORTH, SOUTH = "kal vorn dess umber tack skol".split(), "lia mora tuni pesca zoa rila".split()


def prose(r, names, mark=""):
    return ". ".join(" ".join(r.choice(names) + r.choice(names) + mark for _ in range(8)).capitalize() for _ in range(5)) + "."


def test_languages(spark):
    r = random.Random(3)
    rows = [(i, prose(r, NORTH if i % 2 else SOUTH), "north" if i % 2 else "south") for i in range(60)]
    rows += [(60, None, "north"), (61, "12 -- ²", "south"), (62, "kalvorn lia", None), (None, "x", "north")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    model = language_id.train(docs.where("doc_id < 40"))
    found = {x["id"]: x for x in language_id.languages(docs, model).collect()}
    assert all(found[i]["lang_pred"] == rows[i][2] for i in range(60))
    assert found[60]["lang_pred"] == found[61]["lang_pred"] == "und" and found[60]["score"] == 0
    assert model.predict("tunipescazo")[0] == "south"  # no such word: grams decide
    assert language_id.train(docs.limit(0)).predict("kal") == ("und", 0.0)


def test_quality(spark):
    r = random.Random(4)
    rows = [(i, prose(r, NORTH, "" if i % 3 else "$$%"), int(i % 3 > 0)) for i in range(300)]
    docs = spark.createDataFrame([*rows, (300, None, None), (None, "", 1)], "doc_id long, text string, score int")
    labels = docs.selectExpr("doc_id", "score as quality")
    model = quality.train(docs, labels.where("doc_id < 200"))
    found = {x["row"]["doc_id"]: x["score"] for x in quality.scores(docs, model).collect()}
    assert all((found[i] > 0.7) == (i % 3 > 0) for i in range(200, 300)) and 0 <= found[300] <= 1
    assert quality.train(docs, labels.limit(0)).score(quality.np.zeros((1, len(quality.FEATURES)))) == pytest.approx(0.5)


def test_token_totals_follow_signed_batches(spark, workdir):
    docs = spark.createDataFrame([(1, "a b c", "s", "en"), (2, "d", "s", "en"), (3, None, None, "de")], "doc_id long, text string, source string, lang string")
    counts = token_rollup.token_counts(docs, "v1")
    log = f"{workdir}/log"

    def totals():
        return {(x["source"], x["lang"]): (x["documents"], x["tokens"], x["characters"]) for x in token_rollup.totals(spark, log).collect()}

    for _ in range(2):  # the second run of a batch changes nothing
        token_rollup.commit(token_rollup.inserted(counts), log, "one")
    assert totals() == {("s", "en"): (2, 4, 6), (None, "de"): (1, 0, 0)}
    longer = token_rollup.token_counts(docs.where("doc_id = 2").selectExpr("doc_id", "'d e f' as text", "source", "lang"), "v1")
    token_rollup.commit(token_rollup.revised(counts.where("id = 2"), longer), log, "two")
    token_rollup.commit(token_rollup.deleted(counts.where("id in (1, 3)")), log, "three")
    assert totals() == {("s", "en"): (1, 3, 5)}
    token_rollup.commit(token_rollup.deleted(counts.limit(0)), log, "three")
    assert totals() == {("s", "en"): (2, 6, 10), (None, "de"): (1, 0, 0)}


def test_token_totals_of_a_table_survive_all_kinds_of_changes(spark, data_root, monkeypatch):
    commit, seen = token_rollup.commit, []

    def watched(changes, log, batch):
        seen.append((batch, {r["sign"] for r in changes.select("sign").distinct().collect()}))
        commit(changes, log, batch)

    monkeypatch.setattr(token_rollup, "commit", watched)
    got = jobs.token_totals(spark, f"{data_root}/sf0.001").collect()
    counts = token_rollup.token_counts(jobs.table(spark, f"{data_root}/sf0.001", "documents"), "byte_bpe_50k")
    want = counts.groupBy(*token_rollup.KEYS).agg(F.count("*"), F.sum("tokens"), F.sum("characters")).collect()
    assert sorted(map(repr, map(tuple, got))) == sorted(map(repr, map(tuple, want)))
    assert all(signs in [s for _, s in seen] for signs in ({1}, {-1}, {-1, 1}))
    assert len({batch for batch, _ in seen}) < len(seen)
