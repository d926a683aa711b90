"""From raw documents to sharded training data, in five stages.

Each stage takes the documents that the one before has kept and returns what it
keeps. Between stages the documents are written as Parquet and read again, so a
lost executor costs at most one stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gazetteer.llm import decontamination, mixing, quality, sharding, simhash
from gazetteer.sources.storage import shared_work_dir


def good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that are at least as likely good as bad, by the labelled ones."""
    labels = spark.read.parquet(f"{sf_dir}/labels.parquet")
    scored = quality.with_quality(docs, labels, F.lit(True))
    return scored.where("quality_score >= 0.5").select(*docs.columns)


def one_of_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The document with the smallest id of each group of near duplicates."""
    return simhash.first_of_each(docs)


def without_benchmarks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents of which benchmark passages are less than a twentieth."""
    found = decontamination.find_passages(docs, spark.read.parquet(f"{sf_dir}/benchmark.parquet"))
    return found.where(~decontamination.contaminated()).select(*docs.columns)


def mixed_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The mixture: each document as often as its source's target asks for."""
    return mixing.mixture(docs)


def sharded(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents with their shard and place, near ones in language, source
    and length together."""
    return sharding.hilbert_shards(docs, ["lang", "source", "n_chars"], ["doc_id"])


STAGES = [
    ("quality", good_quality),
    ("near duplicates", one_of_near_duplicates),
    ("benchmarks", without_benchmarks),
    ("mixture", mixed_sources),
    ("shards", sharded),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` table in ``sf_dir``."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        path = shared_work_dir(spark, name.replace(" ", "-"))
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
