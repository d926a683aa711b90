"""Order-dependent operators that stay balanced when one group is huge.

A window partitioned by a group puts the whole group into one task. Where a
group may hold a large share of all rows (one country, one district, one busy
interval), the operators here compute the same running counts with a
distributed prefix sum instead:

1. range-partition the rows by (group, order), which splits a big group over
   many partitions while keeping each partition a contiguous, sorted run;
2. compute the running sum inside each (partition, group) run;
3. total each (partition, group) run - a table of about one row per
   partition plus one per group - and turn those totals into offsets with a
   window over the partitions of each group, which is small;
4. add each run's offset back with a join on (partition, group).

The partitioned rows are stored once (see :func:`materialize`) so that steps
2 and 3 see the same partition ids. Ranks skip step 2's window: within a
sorted partition a row's position in its run follows from its row id.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gazetteer.sources import storage

_PID = "_pid"


def _by_range(df: DataFrame, keys: list[Column], order: Sequence[Column],
              partitions: int | None) -> DataFrame:
    """Range-partition by (keys, order). Without an explicit count the
    shuffle uses ``spark.sql.shuffle.partitions`` and AQE may merge adjacent
    small partitions, which keeps every partition a contiguous range."""
    if partitions:
        return df.repartitionByRange(partitions, *keys, *order)
    return df.repartitionByRange(*keys, *order)


def materialize(df: DataFrame) -> DataFrame:
    """Compute ``df`` once and read it back, cutting its lineage.

    Range partitioning samples its input to choose bounds, so two evaluations
    of the same plan may place a row in different partitions. Everything that
    reads partition ids must therefore read one stored copy: a reliable
    checkpoint in the session's shared checkpoint folder, or, without one, a
    table written to the shared work folder.
    """
    spark = df.sparkSession
    if spark.sparkContext.getCheckpointDir():
        return df.checkpoint(eager=True)
    path = storage.shared_work_dir(spark, "materialized")
    df.write.parquet(path)
    return spark.read.parquet(path)


def prefix_sum(df: DataFrame, group: Sequence[str], order: Sequence[Column],
               weight: Column, name: str, partitions: int | None = None) -> DataFrame:
    """Add ``name``: the sum of ``weight`` over the rows of the same group that
    come strictly before the row in ``order``.

    ``order`` must be a total order within each group (add a unique tiebreak).
    Null group values form groups of their own.
    """
    group = list(group)
    weighted = df.withColumn("_w", weight.cast("bigint"))
    ranged = materialize(_by_range(weighted, [F.col(g).asc_nulls_first() for g in group],
                                   order, partitions).withColumn(_PID, F.spark_partition_id()))
    run = Window.partitionBy(_PID, *group).orderBy(*order)
    local = ranged.withColumn(
        "_local", F.coalesce(F.sum("_w").over(run.rowsBetween(Window.unboundedPreceding, -1)),
                             F.lit(0).cast("bigint")))
    totals = ranged.groupBy(_PID, *group).agg(F.sum("_w").alias("_run_total"))
    offsets = totals.withColumn(
        "_offset",
        F.coalesce(F.sum("_run_total").over(
            Window.partitionBy(*group).orderBy(_PID)
            .rowsBetween(Window.unboundedPreceding, -1)), F.lit(0).cast("bigint")),
    ).select(F.col(_PID).alias("_o_pid"), *[F.col(g).alias(f"_o_{g}") for g in group],
             "_offset")
    # Fresh names on the offsets side keep the self-join unambiguous.
    cond = [F.col(_PID) == F.col("_o_pid")] + [
        F.col(g).eqNullSafe(F.col(f"_o_{g}")) for g in group]
    joined = local.join(offsets, cond, "inner")
    return joined.select(*df.columns, (F.col("_local") + F.col("_offset")).alias(name))


def rank_within_groups(df: DataFrame, group: Sequence[str], order: Sequence[Column],
                       name: str = "rank", partitions: int | None = None,
                       totals: dict[str, Column] | None = None) -> DataFrame:
    """1-based position of each row in its group by ``order`` (a total order),
    without sending a group to a single task. ``totals`` names further columns,
    each the sum of an expression over the whole group.

    A special case of the prefix sum that needs no window: after range
    partitioning and sorting within partitions, a run of one group in one
    partition is a contiguous block of rows, so a row's position in its run is
    its ``monotonically_increasing_id`` minus the run's first one. Both are
    stored with the rows, and only the small run table is aggregated.
    """
    group, totals = list(group), totals or {}
    keys = [F.col(g).asc_nulls_first() for g in group]
    ranged = materialize(
        _by_range(df, keys, order, partitions).sortWithinPartitions(*keys, *order)
        .withColumn(_PID, F.spark_partition_id())
        .withColumn("_row", F.monotonically_increasing_id()))
    runs = ranged.groupBy(_PID, *group).agg(F.min("_row").alias("_first"),
                                           F.count(F.lit(1)).alias("_run_rows"),
                                           *[F.sum(c).alias(f"_run_{t}") for t, c in totals.items()])
    offsets = runs.withColumn(
        "_offset",
        F.coalesce(F.sum("_run_rows").over(
            Window.partitionBy(*group).orderBy(_PID)
            .rowsBetween(Window.unboundedPreceding, -1)), F.lit(0).cast("bigint")),
    ).select(F.col(_PID).alias("_o_pid"), *[F.col(g).alias(f"_o_{g}") for g in group],
             "_first", "_offset",
             *[F.sum(f"_run_{t}").over(Window.partitionBy(*group)).alias(t) for t in totals])
    cond = [F.col(_PID) == F.col("_o_pid")] + [
        F.col(g).eqNullSafe(F.col(f"_o_{g}")) for g in group]
    joined = ranged.join(offsets, cond, "inner")
    position = F.col("_offset") + (F.col("_row") - F.col("_first")) + 1
    return joined.select(*df.columns, position.cast("int").alias(name), *totals)


def group_medians(df: DataFrame, group: Sequence[str], value: str, tiebreak: Sequence[Column], name: str) -> DataFrame:
    """The exact median ``name`` of a column in each group: the middle value, or the mean
    of the middle two. ``tiebreak`` orders equal values. A group's values are ranked over
    many tasks, so none has to hold them all, as a percentile aggregate would."""
    ranked = rank_within_groups(df, group, [F.col(value).asc(), *tiebreak], "_rank", totals={"_n": F.lit(1)})
    twice = F.col("_rank").cast("bigint") * 2
    return ranked.where(twice.between(F.col("_n"), F.col("_n") + 2)).groupBy(*group).agg(F.avg(value).alias(name))
