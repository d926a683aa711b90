"""Readers for the landed tables.

The raw city, country and language files arrive as rows of a line table: the
text of each line with the file it came from and its position. City lines also
carry when their file was extracted at the source (``as_of``) and when it
landed (``received_at``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

CITY_LINES = "city_lines"
COUNTRY_LINES = "country_lines"
COUNTRY_LANGUAGE_LINES = "country_language_lines"


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """A landed table stored as Parquet under ``tables_dir``."""
    return spark.read.parquet(table_path(tables_dir, name))


#: Setting with the number of partitions that raw lines are dealt to before they are
#: parsed. Unset, they are parsed as the scan splits them, without a shuffle.
PARSE_PARTITIONS = "spark.gazetteer.parsePartitions"


def spread(df: DataFrame, keys: list[str], partitions: int | None = None) -> DataFrame:
    """Deal lines to as many partitions as ``PARSE_PARTITIONS`` says, or else to
    ``partitions``, if either is set.

    Parsing is CPU work per line, so a table landed as one large file with a single
    row group is parsed by one task otherwise. Hash partitioning on ``keys`` is
    deterministic, so a retried task sees the same rows.
    """
    partitions = df.sparkSession.conf.get(PARSE_PARTITIONS, None) or partitions
    return df.repartition(int(partitions), *keys) if partitions else df


def city_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return spread(read_table(spark, tables_dir, CITY_LINES), ["file_name", "line_no"])


def country_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, COUNTRY_LINES)


def country_language_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, COUNTRY_LANGUAGE_LINES)
