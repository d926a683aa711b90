"""Mix sources to target weights by repeating or thinning their documents.

Each source gets a share of the mixture. Dividing that share by what the source
holds gives a repetition rate, and every document of the source is emitted
``floor(rate)`` times plus, with probability equal to the remaining fraction,
once more. The draw is a hash of the document and a seed, so reruns, retried
tasks and other partitionings give the same mixture.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gazetteer.operators.ordered import materialize, rank_within_groups

WORD = r"[^\x20\x09-\x0D]+"

#: A table of sources up to this size is sent to every executor; a larger one
#: is joined by key.
BROADCAST_BYTES = 8 << 20


def word_count(text: Column) -> Column:
    """Number of runs of characters other than ASCII white space; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("bigint")


def source_targets(sizes: DataFrame, weights: Sequence[float] = (1, 2, 3),
                   ceiling: float = 3.0) -> DataFrame:
    """Words that the mixture takes of each source.

    ``sizes`` has ``source`` and ``size`` (words of one document). Sources in
    code-point order, null last, weigh ``weights`` in turn and share the total
    size by weight. No target exceeds ``ceiling`` times what its source holds;
    the excess is shared again among the others by weight until none is above.

    Returns ``source, source_size, target``, one row per source. A source
    without words has target 0.
    """
    totals = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    ranked = rank_within_groups(totals.withColumn("_all", F.lit(0)), ["_all"],
                                [F.col("source").asc_nulls_last()], "_rank")
    cycle = F.array(*[F.lit(float(w)) for w in weights])
    sources = materialize(ranked.select(
        "source", "source_size",
        F.get(cycle, F.pmod(F.col("_rank") - 1, F.lit(len(weights)))).alias("_weight")))

    most = F.col("source_size") * F.lit(float(ceiling))
    total, per_weight, full = None, 0.0, -1
    while True:
        # Sources whose share is above their ceiling stop there; what they leave
        # raises the share of the others, which may stop more of them.
        stopped = F.col("_weight") * F.lit(per_weight) >= most
        row = sources.agg(
            F.sum("source_size").alias("total"),
            F.count_if(stopped).alias("full"),
            F.sum(F.when(stopped, most).otherwise(0.0)).alias("taken"),
            F.sum(F.when(stopped, 0.0).otherwise(F.col("_weight"))).alias("open"),
        ).first()
        total = row["total"] or 0
        if row["full"] == full or not row["open"]:
            break
        full, per_weight = row["full"], (total - row["taken"]) / row["open"]
    target = F.least(F.col("_weight") * F.lit(per_weight), most)
    return sources.select("source", "source_size", target.alias("target"))


def with_copies(documents: DataFrame, weights: Sequence[float] = (1, 2, 3),
                ceiling: float = 3.0, seed: int = 17) -> DataFrame:
    """``documents`` with ``size``, ``source_size``, ``target`` and ``copies``,
    the number of times the mixture takes each document.

    Needs ``doc_id``, ``text`` and ``source``; other columns are kept, and
    columns named like the new ones are replaced. Rows equal in id and text
    share one draw. Null and empty texts have size 0; they follow their
    source's rate like any other. An empty table gives an empty result.
    """
    new = ("size", "source_size", "target", "copies")
    sized = documents.drop(*new).withColumn("size", word_count(F.col("text")))
    targets = source_targets(sized.select("source", "size"), weights, ceiling)
    row = targets.agg(F.sum(F.coalesce(F.octet_length("source"), F.lit(0)) + 64)).first()
    if (row[0] or 0) <= BROADCAST_BYTES:
        targets = F.broadcast(targets)
    targets = targets.withColumnRenamed("source", "_source")
    joined = sized.join(targets, F.col("source").eqNullSafe(F.col("_source"))).drop("_source")
    rate = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0)
    draw = F.shiftrightunsigned(F.xxhash64(F.lit(seed), "doc_id", "text"), 11) * F.lit(2.0 ** -53)
    whole = F.floor(rate)
    return joined.withColumn("copies", (whole + (draw < rate - whole).cast("int")).cast("int"))


def mixture(documents: DataFrame, **options) -> DataFrame:
    """The mixture itself: each document repeated as often as it is taken, in
    the columns of ``documents``."""
    taken = with_copies(documents, **options).where("copies > 0")
    return (taken.withColumn("_copy", F.explode(F.sequence(F.lit(1), F.col("copies"))))
            .select(*documents.columns))
