"""Generic relational operators over DataFrames.

Each is a thin, declarative composition of built-in DataFrame operations so
that Catalyst can prune columns, push filters into the scan and choose the
join strategy; none of them collects data to the driver.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gazetteer.functions.dialect import INTEGER_PATTERN


def project_columns(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Keep and reorder columns. Bag semantics: duplicates stay."""
    return df.select(*columns)


def cast_int_column(df: DataFrame, column: str, strict: bool = True,
                    spark_type: str = "int") -> DataFrame:
    """Convert a text column to integers.

    A value must be an optional sign and ASCII digits that fit the type. With
    ``strict`` a non-null value that does not convert fails the job; otherwise
    it becomes null. The guard sits in a filter so that column pruning cannot
    drop it.
    """
    text = F.col(column)
    value = F.when(text.rlike(INTEGER_PATTERN), text.try_cast(spark_type))
    out = df.withColumn(column, value)
    if strict:
        bad = text.isNotNull() & value.isNull()
        guard = F.when(bad, F.raise_error(F.concat(
            F.lit(f"not a valid {spark_type} in column {column}: "), text)))
        out = df.where(guard.isNull()).withColumn(column, value)
    return out


def filter_greater_than(df: DataFrame, column: str, threshold) -> DataFrame:
    """Rows whose ``column`` is strictly above ``threshold``."""
    return df.where(F.col(column) > F.lit(threshold))


def filter_equals_all(df: DataFrame, equalities: Mapping[str, object]) -> DataFrame:
    """Rows matching every ``column == value`` exactly (case-sensitive)."""
    cond: Column = F.lit(True)
    for column, value in equalities.items():
        cond = cond & (F.col(column) == F.lit(value))
    return df.where(cond)


def join_inner_equi(left: DataFrame, right: DataFrame, key: str) -> DataFrame:
    """Inner equi-join on one key column: m x n rows for a key held by m left
    and n right rows. Spark chooses broadcast or sort-merge from the sides'
    measured sizes; AQE re-plans and splits skewed partitions at run time."""
    return left.join(right, on=key, how="inner")


def count_by_key(df: DataFrame, key: str | Sequence[str], name: str = "row_count") -> DataFrame:
    """Rows per key, with a map-side partial count before the shuffle."""
    keys = [key] if isinstance(key, str) else list(key)
    return df.groupBy(*keys).agg(F.count(F.lit(1)).alias(name))


def sort_by_key(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Total order by ``keys`` ascending (strings in UTF-8 byte order).

    Spark range-partitions the rows, so the part files of a written result,
    read in name order, are globally sorted without a single-task merge.
    """
    return df.orderBy(*[F.col(k).asc_nulls_first() for k in keys])


def latest_per_key(df: DataFrame, key: str | Sequence[str], order: Sequence[str],
                   payload: Sequence[str]) -> DataFrame:
    """One row per key: the row that is greatest by ``order`` (a lexicographic
    tuple), carrying ``payload``.

    Expressed as ``max(struct(order..., payload...))`` so the reduction is an
    aggregate with a map-side partial step: a key that holds a large share of
    the rows is reduced to one row per input partition before the shuffle,
    instead of landing whole in one task as a window would.
    """
    keys = [key] if isinstance(key, str) else list(key)
    packed = F.max(F.struct(*[F.col(c) for c in order], *[F.col(c) for c in payload]))
    return df.groupBy(*keys).agg(packed.alias("_best")).select(
        *keys, *[F.col(f"_best.{c}").alias(c) for c in (*order, *payload)]
    )


def earliest_per_key(df: DataFrame, key: str | Sequence[str], order: Sequence[str],
                     payload: Sequence[str]) -> DataFrame:
    """Like :func:`latest_per_key`, with the smallest row by ``order``."""
    keys = [key] if isinstance(key, str) else list(key)
    packed = F.min(F.struct(*[F.col(c) for c in order], *[F.col(c) for c in payload]))
    return df.groupBy(*keys).agg(packed.alias("_best")).select(
        *keys, *[F.col(f"_best.{c}").alias(c) for c in (*order, *payload)]
    )


def top_k_per_group(df: DataFrame, group: Sequence[str], order: Sequence[Column], k: int,
                    rank_name: str = "rank") -> DataFrame:
    """The first ``k`` rows of each group by ``order``, with their 1-based
    position. ``order`` must be a total order within each group.

    ``row_number() <= k`` lets the optimizer insert a partial group limit
    before the shuffle, so at most ``k`` rows per group leave each map task.
    """
    w = Window.partitionBy(*group).orderBy(*order)
    return df.withColumn(rank_name, F.row_number().over(w)).where(F.col(rank_name) <= k)
