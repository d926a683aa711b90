"""Shards cut from a Hilbert curve through several metadata dimensions.

Each dimension is quantised into bins of about equal numbers of rows, the bins
of a row are the coordinates of a cell, and cells are numbered along a Hilbert
curve, which keeps cells that are near in every dimension near in the order.
Cutting the order into runs therefore gives files with narrow ranges in all
dimensions at once, so that a filter on any of them skips most files.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from gazetteer.operators.ordered import prefix_sum
from gazetteer.sources.storage import shared_work_dir


def hilbert_index(cells: np.ndarray, bits: int) -> np.ndarray:
    """Position along the Hilbert curve of each cell.

    ``cells`` is an integer array of one row per dimension, with coordinates
    below ``2 ** bits``. Follows J. Skilling, "Programming the Hilbert curve"
    (2004): undo the rotations from the top bit down, Gray-decode, interleave.
    """
    x = cells.astype(np.int64).copy()
    dims = len(x)
    for level in range(bits - 1, 0, -1):
        top, low = 1 << level, (1 << level) - 1
        for d in range(dims):
            flip = (x[d] & top) != 0
            swap = np.where(flip, 0, (x[0] ^ x[d]) & low)
            x[0] ^= np.where(flip, low, swap)
            x[d] ^= swap
    for d in range(1, dims):
        x[d] ^= x[d - 1]
    parity = np.zeros_like(x[0])
    for level in range(bits - 1, 0, -1):
        parity ^= np.where(x[-1] & (1 << level), (1 << level) - 1, 0)
    x ^= parity
    index = np.zeros_like(x[0])
    for level in range(bits - 1, -1, -1):
        for d in range(dims):
            index = (index << 1) | ((x[d] >> level) & 1)
    return index


def bin_bounds(rows: DataFrame, dimensions: Sequence[str], bits: int) -> list[list[tuple]]:
    """For each dimension, at most ``2 ** bits`` pairs of a bin's first value and its
    number, ascending.

    A value's bin is the share of rows below it, so that bins hold about equally
    many rows and a dimension of few values spreads over the whole range too. Counts
    every row, through one table of value frequencies: a value that holds a third of
    all rows is one row there. Nulls come first, in bin 0, and have no pair.
    """
    values = F.array(*[
        F.struct(F.lit(i).alias("dim"),
                 (F.col(d) if is_text else F.lit(None).cast("string")).alias("word"),
                 (F.lit(None).cast("double") if is_text else _number(d)).alias("number"))
        for i, (d, is_text) in enumerate(_text_columns(rows, dimensions).items())])
    frequencies = (rows.select(F.explode(values).alias("v")).select("v.*")
                   .groupBy("dim", "word", "number").agg(F.count(F.lit(1)).alias("n")))
    before = prefix_sum(frequencies, ["dim"], [F.col("word"), F.col("number")], F.col("n"), "before")
    total = rows.count()
    firsts = (before.where("word is not null or number is not null")
              .groupBy("dim", F.floor(F.col("before") * (1 << bits) / F.lit(max(total, 1))).alias("bin"))
              .agg(F.min(F.struct("word", "number")).alias("first")).collect())
    bounds: list[list] = [[] for _ in dimensions]
    for r in firsts:
        first = r["first"]["word"] if r["first"]["number"] is None else r["first"]["number"]
        bounds[r["dim"]].append((first, r["bin"]))
    return [sorted(b) for b in bounds]


def _text_columns(rows: DataFrame, dimensions: Sequence[str]) -> dict[str, bool]:
    return {d: isinstance(rows.schema[d].dataType, StringType) for d in dimensions}


def _number(column: str) -> Column:
    """The column as a double, with null for what is no number."""
    value = F.col(column).cast("double")
    return F.when(~F.isnan(value), value)


def curve_position(rows: DataFrame, dimensions: Sequence[str], bits: int = 8) -> Column:
    """Column with each row's cell number along the curve; a null coordinate is
    the lowest cell of its dimension."""
    if not 0 < bits * len(dimensions) < 63:
        raise ValueError("the curve's cells must number less than 2 ** 63")
    bounds = [(np.array([v for v, _ in b], dtype=object), np.array([n for _, n in b], dtype=np.int64))
              for b in bin_bounds(rows, dimensions, bits)]

    @F.pandas_udf("bigint")
    def position(*columns: pd.Series) -> pd.Series:
        cells = np.zeros((len(columns), len(columns[0])), dtype=np.int64)
        for cell, column, (firsts, numbers) in zip(cells, columns, bounds):
            known = column.notna().to_numpy()
            if known.any():
                found = np.searchsorted(firsts, column[known].to_numpy(dtype=object), side="right")
                cell[known] = numbers[np.maximum(found - 1, 0)]
        return pd.Series(hilbert_index(cells, bits))

    return position(*[F.col(d) if is_text else _number(d) for d, is_text in _text_columns(rows, dimensions).items()])


def hilbert_shards(rows: DataFrame, dimensions: Sequence[str], tiebreak: Sequence[str],
                   shards: int = 16, bits: int = 8) -> DataFrame:
    """``rows`` with ``shard`` (0 to ``shards`` - 1) and ``slot`` (its place in
    the shard, from 0 without gaps).

    Rows are ordered by curve position, then ``tiebreak``, and the order is cut
    into runs whose lengths differ by one at most. Repeated rows take
    successive places. With fewer rows than shards some shards are empty. The
    order is range-partitioned, so no shard or cell has to fit into one task;
    the partitioned rows are stored once in the shared work folder, because a
    second sampling of the ranges could move rows.
    """
    spark = rows.sparkSession
    kept = [c for c in rows.columns if c not in ("shard", "slot")]
    order = ["_curve", *tiebreak]
    ranged = (rows.withColumn("_curve", curve_position(rows, dimensions, bits))
              .repartitionByRange(*order).sortWithinPartitions(*order)
              .select(*kept, F.spark_partition_id().alias("_part"),
                      F.monotonically_increasing_id().alias("_row")))
    path = shared_work_dir(spark, "curve-order")
    ranged.write.parquet(path)
    stored = spark.read.schema(ranged.schema).parquet(path)

    # One row per partition.
    parts = stored.groupBy("_part").agg(F.min("_row").alias("_first"), F.count(F.lit(1)).alias("_n"))
    everything = Window.orderBy("_part")
    parts = parts.select("_part", "_first", F.sum("_n").over(everything).alias("_upto"), "_n",
                         F.sum("_n").over(Window.partitionBy()).alias("_total"))
    place = F.col("_row") - F.col("_first") + F.col("_upto") - F.col("_n")
    return (stored.join(F.broadcast(parts), "_part")
            .withColumn("_place", place)
            .withColumn("shard", F.expr(f"cast(((_place + 1) * {shards} - 1) div _total as int)"))
            .withColumn("slot", F.expr(f"_place - (shard * _total) div {shards}"))
            .select(*kept, "shard", "slot"))
