"""Exact duplicates, combined in stages so that no group is too large.

Texts are grouped by their full content, with the digest in front of it only to
spread and order the groups. A group of copies may hold a third of all rows, so
it is combined in three steps:

1. each task merges the copies it has read (the map side of the aggregation);
2. copies are merged within (digest, salt), which splits a group over ``SALTS``
   keys;
3. the at most ``SALTS`` winners of each text are merged into one.

The outcome goes back to the documents along the same salts, so that join is as
even as the grouping.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Salts are bits of a bigint, which combines without any per-group buffer.
SALTS = 64


def normalised(text: Column) -> Column:
    """``text`` with each run of ASCII white space as one space; null as empty."""
    return F.regexp_replace(F.coalesce(text, F.lit("")), r"[\x20\x09-\x0D]+", " ")


def mark_copies(documents: DataFrame) -> DataFrame:
    """Which document of each group of equal texts stays.

    Texts are equal if they match after :func:`normalised`. Needs ``doc_id`` and
    ``text`` and returns one row per input row: ``doc_id``, ``keep_id`` (the
    smallest ``doc_id`` of the group), ``group_size``, ``kept`` and ``digest``
    (SHA-256 of the normalised text).

    Null and empty texts are one group. Ids are expected to be unique: where
    the smallest id repeats, all its rows are marked as kept. A row without an
    id is kept only if its whole group has none.
    """
    content = normalised(F.col("text"))
    rows = documents.select(
        "doc_id", content.alias("content"),
        F.pmod(F.xxhash64("doc_id"), F.lit(SALTS)).cast("int").alias("salt"))
    digest = F.unhex(F.sha2(F.col("content").cast("binary"), 256)).alias("digest")

    salted = (rows.select("*", digest).groupBy("digest", "salt", "content")
              .agg(F.min("doc_id").alias("keep_id"), F.count(F.lit(1)).alias("group_size")))
    whole = (salted.groupBy("digest", "content")
             .agg(F.min("keep_id").alias("keep_id"), F.sum("group_size").alias("group_size"),
                  F.bit_or(F.expr("shiftleft(1L, salt)")).alias("salts")))
    # Only texts with copies have anything to tell their documents.
    groups = (whole.where("group_size > 1")
              .select("digest", "keep_id", "group_size",
                      F.explode(F.filter(F.sequence(F.lit(0), F.lit(SALTS - 1)),
                                         lambda s: F.getbit("salts", s) == 1)).alias("salt")))
    return (rows.select("doc_id", "salt", digest)
            .join(groups, ["digest", "salt"], "left")
            .select("doc_id",
                    F.when(F.col("group_size").isNull(), F.col("doc_id"))
                    .otherwise(F.col("keep_id")).alias("keep_id"),
                    F.coalesce("group_size", F.lit(1).cast("bigint")).alias("group_size"),
                    F.when(F.col("group_size").isNull(), True)
                    .otherwise(F.col("doc_id").eqNullSafe(F.col("keep_id"))).alias("kept"),
                    "digest"))
