"""The operators applied to the tables of a data folder.

Each job takes (spark, data folder), runs one operator over every row and whole
text of its table, and returns one row for each document or page. Texts, spans
and archives stay with the operators; the jobs return their sizes and digests.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cabmeter.llm import (
    decontamination,
    exact_dedup,
    importance,
    language_id,
    main_text,
    manifest,
    mixing,
    pieces,
    quality,
    simhash_dedup,
    substring_dedup,
    token_rollup,
    warc,
)
from cabmeter.llm.batches import stored
from cabmeter.sources.files import scratch_dir

#: From this score on a document counts as good.
GOOD = 0.7
TOKENIZER = "byte_bpe_50k"
#: Characters of a text that count as its opening.
OPENING = 1000


def table(spark: SparkSession, sf_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{sf_dir}/{name}.parquet")


def hex64(value: Column) -> Column:
    """16 lowercase hex digits of a long."""
    return F.lower(F.lpad(F.hex(value), 16, "0"))


def exact_duplicates(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Which document stays of each group whose texts are equal but for white space."""
    found = exact_dedup.exact_duplicates(table(spark, sf_dir, "documents"))
    return found.select(F.col("id").alias("doc_id"), "keep_id", "group_size", "kept", F.lower(F.hex("digest")).alias("text_sha256"))


def near_duplicates(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Fingerprint and near-duplicate group of each document."""
    found = simhash_dedup.near_duplicates(table(spark, sf_dir, "documents"), shingle=4, distance=4)
    return found.select(F.col("id").alias("doc_id"), hex64(F.col("print")).alias("fingerprint"), "component_id")


def repeated_passages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """What is left of each document without passages of 50 words or more that an earlier one has."""
    found = substring_dedup.without_repeats(table(spark, sf_dir, "documents"), length=50)
    return found.select(F.col("id").alias("doc_id"), "n_words", "n_removed", F.sha2("kept", 256).alias("kept_sha256"))


def benchmark_leaks(spark: SparkSession, sf_dir: str) -> DataFrame:
    """How much of each document lies in benchmark passages of ten words, and of which items."""
    found = decontamination.benchmark_hits(table(spark, sf_dir, "documents"), table(spark, sf_dir, "benchmark"), length=10)
    names = F.array_sort(F.col("item_ids").cast("array<string>"))
    n_hit = F.aggregate("hits", F.lit(0).cast("long"), lambda total, hit: total + hit["end"] - hit["start"])
    return found.select(
        F.col("row.doc_id").alias("doc_id"),
        "n_words",
        n_hit.alias("n_hit"),
        F.size("item_ids").cast("long").alias("n_items"),
        F.sha2(F.array_join(names, ","), 256).alias("items_sha256"),
        (n_hit > 0).alias("contaminated"),
    )


def piece_ids(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Number and digest of each document's piece ids, and the digest of the text that they decode to."""
    docs = table(spark, sf_dir, "documents").select("doc_id", "text")
    coded = pieces.decode(pieces.encode(docs).select(F.struct("row.doc_id").alias("row"), "ids"))
    return coded.select(
        "row.doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), " "), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def page_texts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The main text of each page and its length."""
    found = main_text.main_texts(table(spark, sf_dir, "pages"))
    return found.select("row.page_id", "row.url", F.col("main_text").alias("text"), F.length("main_text").cast("long").alias("n_chars"))


def page_archives(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Archives every page as a WARC record and reads the archives back."""
    pages = table(spark, sf_dir, "pages")
    folder = warc.archive_folder(pages)
    records = warc.read_archives(warc.write_archives(pages, folder), folder)
    return records.select(
        page_number("record_id").alias("page_id"),
        "payload_bytes",
        "payload_digest",
        "record_type",
        page_number("refers_to").alias("refers_to"),
        "verified",
    )


def page_number(name: str) -> Column:
    """The page id inside a record name; NULL where the page had none."""
    return F.expr(f"try_cast(substring_index({name}, ':', -1) as bigint)")


def token_totals(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Token totals of all documents, kept up to date while their counts arrive, change, go and return.

    A third of the documents is counted by its opening first and revised to the
    whole text, another third is taken out and added again, and the last third
    comes in a batch that is delivered twice.
    """
    log = scratch_dir(spark, "token_log")
    docs = table(spark, sf_dir, "documents").select("doc_id", "source", "lang", "text")
    openings = docs.where(third("doc_id") == 0).withColumn("text", F.substring("text", 1, OPENING))
    early = stored(token_rollup.token_counts(openings, TOKENIZER), "opening_counts")
    counts = stored(token_rollup.token_counts(docs, TOKENIZER), "token_counts")
    whole, moved, repeated = (counts.where(third("id") == n) for n in range(3))
    for batch, changes in [
        ("openings", token_rollup.inserted(early)),
        ("moved", token_rollup.inserted(moved)),
        ("repeated", token_rollup.inserted(repeated)),
        ("whole_texts", token_rollup.revised(early, whole)),
        ("taken_out", token_rollup.deleted(moved)),
        ("repeated", token_rollup.inserted(repeated)),
        ("returned", token_rollup.inserted(moved)),
    ]:
        token_rollup.commit(changes, log, batch)
    return token_rollup.totals(spark, log)


def third(id_col: str) -> Column:
    """0, 1 or 2 by the document's id."""
    return F.pmod(F.xxhash64(id_col), F.lit(3))


def trained_quality(spark: SparkSession, sf_dir: str) -> quality.AdditiveModel:
    """The quality model learnt from the labelled documents that are not held out."""
    labels = table(spark, sf_dir, "labels").where(~language_id.held_out(F.col("doc_id")))
    return quality.train(table(spark, sf_dir, "documents"), labels)


def document_quality(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Quality score of each document and whether it passes."""
    found = quality.scores(table(spark, sf_dir, "documents").select("doc_id", "text"), trained_quality(spark, sf_dir))
    doc_id = F.col("row.doc_id")
    return found.select(doc_id, language_id.held_out(doc_id).alias("held_out"), "score", (F.col("score") >= GOOD).cast("int").alias("predicted"))


def document_languages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Predicted language of each document."""
    docs = table(spark, sf_dir, "documents")
    model = language_id.train(docs.where(~language_id.held_out(F.col("doc_id"))))
    found = language_id.languages(docs, model)
    return found.select(F.col("id").alias("doc_id"), language_id.held_out(F.col("id")).alias("held_out"), "lang_pred", "score")


def importance_draw(spark: SparkSession, sf_dir: str) -> DataFrame:
    """How much each document reads like the benchmark, and the tenth that is drawn for it."""
    weighted = importance.weights(table(spark, sf_dir, "documents"), table(spark, sf_dir, "benchmark"), keep=["doc_id"])
    return importance.ranked(weighted).select("row.doc_id", "n_features", "weight", "score", "rank")


def manifest_proofs(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Proof of each document against the manifest of all, tried on a copy in which every seventh length is off by one."""
    docs = table(spark, sf_dir, "documents")
    altered = F.col("n_chars") + F.when(F.crc32(F.col("doc_id").cast("string")) % 7 == 0, 1).otherwise(0)
    columns = [F.col(c) for c in ("doc_id", "source", "lang", "n_chars", "text")]
    shown = [altered if i == 3 else c for i, c in enumerate(columns)]
    leaves = docs.select("doc_id", "lang", manifest.leaf(*columns).alias("leaf"), manifest.leaf(*shown).alias("shown"))
    found = manifest.proofs(leaves, "lang", "doc_id").withColumn("folded_root", manifest.folded(F.col("row.shown"), F.col("siblings")))
    sides = F.transform("siblings", lambda side: F.concat(side["before"], side["after"]))
    return found.select(
        "row.doc_id",
        "row.leaf",
        "subroot",
        "root",
        F.sha2(F.array_join(sides, ""), 256).alias("proof_sha256"),
        "folded_root",
        (F.col("folded_root") == F.col("root")).alias("verified"),
    )


def source_mix(spark: SparkSession, sf_dir: str) -> DataFrame:
    """How many words of each document a mix of all sources by weight takes."""
    mix = mixing.Mix(table(spark, sf_dir, "documents"))
    return mix.taken().select(F.col("id").alias("doc_id"), "size", "source_size", "target", "taken")
