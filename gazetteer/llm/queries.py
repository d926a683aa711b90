"""Jobs over a folder of tables: each applies one operator of this package to a
whole table and returns its outcome in plain columns."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gazetteer.llm import (
    collocations, decontamination, exact_copies, lattice, licenses, mixing, quality,
    ranked_search, sharding, simhash, url_lists,
)

#: Sites that a crawl leaves out or takes in, whatever else is listed.
SITE_RULES = (("com/", "allow"), ("example.com/en/", "block"), ("www.example.com/en/", "allow"),
              ("net/es/", "block"), ("net/fr/", "block"))
#: Words in the names of sites that mostly carry advertising or adult content.
LISTED_WORDS = ("adult", "ads", "bets", "casino", "pills", "spam")


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def fold(doc_id: str, folds: int) -> Column:
    """A document's fold, from the CRC-32 of its id as text."""
    return F.crc32(F.col(doc_id).cast("string").cast("binary")) % folds


def judged_urls(spark: SparkSession, folder: str) -> DataFrame:
    """A verdict for every page's URL. The tables hold no list of unwanted
    addresses, so the list is drawn from the pages: the addresses of all sites
    with a listed word in their name."""
    pages = _table(spark, folder, "pages").select("page_id", "url")
    host, path = url_lists.host_of(F.col("url")), url_lists.path_of(F.col("url"))
    listed = pages.where(F.arrays_overlap(F.split(host, "[.-]"), F.array(*map(F.lit, LISTED_WORDS))))
    judged = url_lists.judge_urls(pages, SITE_RULES, listed.select(url_lists.canonical(host, path).alias("address")))
    return judged.select("page_id", "host", "path", "rule", "verdict", "is_listed")


def language_model_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Log10 probability of every text, learnt from four fifths of them."""
    held_out = fold("doc_id", 5) == 1
    scored = lattice.score_texts(_table(spark, folder, "documents"), ~held_out,
                                 os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    return scored.select("doc_id", held_out.alias("held_out"), "n_tokens", "n_known", "train_tokens",
                         "base_score", "score")


def curve_shards(spark: SparkSession, folder: str) -> DataFrame:
    """The documents' places in 16 shards of equally many rows, cut from a curve
    through language, source and size."""
    text = F.coalesce(F.col("text"), F.lit(""))
    rows = _table(spark, folder, "documents").select(
        "doc_id", "lang", "source", (F.octet_length(text) + 1).cast("bigint").alias("size"),
        F.crc32(text.cast("binary")).alias("text_crc32"))
    return sharding.hilbert_shards(rows, ["lang", "source", "size"], ["doc_id", "text_crc32"]).select(
        "doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"))


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Quality of every text, learnt from two thirds of the labelled ones."""
    held_out = fold("doc_id", 3) == 1
    scored = quality.with_quality(_table(spark, folder, "documents").select("doc_id", "text"),
                                  _table(spark, folder, "labels"), ~held_out)
    return scored.select("doc_id", held_out.alias("held_out"), F.col("quality_score").alias("score"),
                         (F.col("quality_score") >= 0.5).cast("int").alias("predicted"))


def exact_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """For every document, which one of its exact copies stays."""
    return exact_copies.mark_copies(_table(spark, folder, "documents")).select(
        "doc_id", "keep_id", "group_size", "kept", F.lower(F.hex("digest")).alias("text_sha256"))


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprint and group of near duplicates of every document."""
    return simhash.near_duplicates(_table(spark, folder, "documents")).select(
        "doc_id", F.lower(F.lpad(F.hex("print"), 16, "0")).alias("fingerprint"), "component_id")


def source_mixture(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of each document the mixture takes."""
    return mixing.with_copies(_table(spark, folder, "documents").select("doc_id", "text", "source")).select(
        "doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"))


def benchmark_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Benchmark passages in every document."""
    found = decontamination.find_passages(
        _table(spark, folder, "documents").select("doc_id", "text"), _table(spark, folder, "benchmark"))
    return found.select(
        "doc_id", "n_words", decontamination.n_hit().alias("n_hit"), F.size("items").cast("bigint").alias("n_items"),
        F.sha2(F.array_join("items", ",").cast("binary"), 256).alias("items_sha256"),
        decontamination.contaminated().alias("contaminated"))


def license_notices(spark: SparkSession, folder: str) -> DataFrame:
    """Licences named or quoted in every document. The score is the share of a notice
    that the text contains; a licence named in full counts as 1."""
    found = licenses.find_licenses(_table(spark, folder, "documents"))
    base, places = F.array_distinct("places.label"), F.col("places.word")
    return found.select(
        "doc_id", "n_words", F.size("places").cast("bigint").alias("n_base"),
        F.array_min(places).cast("bigint").alias("first_word"), F.array_max(places).cast("bigint").alias("last_word"),
        F.array_join(F.array_sort(base), ",").alias("base_labels"),
        F.array_join(F.array_sort(F.array_union(base, F.col("notices.label"))), ",").alias("labels"),
        F.when(F.size("places") > 0, 1.0).otherwise(F.coalesce(F.array_max("notices.score"), F.lit(0.0))).alias("score"))


def phrase_collocations(spark: SparkSession, folder: str) -> DataFrame:
    """Each language's 2,000 phrases that stand together most above chance."""
    return collocations.find_collocations(_table(spark, folder, "documents"))


def ranked_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The ten documents that answer each benchmark item best."""
    return ranked_search.best_documents(_table(spark, folder, "documents"), _table(spark, folder, "benchmark"))
