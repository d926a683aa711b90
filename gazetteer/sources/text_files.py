"""Read folders of delivered text files as one row per line.

Spark's text source reads a file in splits, so a big file is scanned by many
tasks. It does not report line numbers, and it drops a UTF-8 byte order mark
at the very start of a file. Both are recovered from the scan metadata
without reading any file whole:

* each split (``file_block_start``) is a contiguous run of rows within one
  scan partition, so a row's position in its split is its
  ``monotonically_increasing_id`` minus the split's smallest one, and the
  split's offset in its file is the line count of the file's earlier splits;
* a file whose size exceeds the bytes of its lines plus line feeds by the
  three bytes of U+FEFF started with a byte order mark, which is put back on
  its first line.

Files are UTF-8 with line feeds ending their lines, as the landing dialect
prescribes; a carriage return before a line feed would be counted as part of
the gap.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from gazetteer.sources.delimited import split_valid
from gazetteer.sources.layouts import Layout

BOM = "\ufeff"
_BOM_BYTES = 3


def scan_lines(spark: SparkSession, path: str) -> DataFrame:
    """Every line of the text files under ``path`` as ``line`` (no order),
    exactly as written, a leading byte order mark included."""
    return scan_text_files(spark, path).select("line")


def scan_text_files(spark: SparkSession, path: str) -> DataFrame:
    """One row per line of each file under ``path``: file_name (base name),
    line_no (1-based position in the file) and line, exactly as written."""
    raw = spark.read.text(path).select(
        F.col("_metadata.file_path").alias("_path"),
        F.col("_metadata.file_name").alias("file_name"),
        F.col("_metadata.file_size").alias("_size"),
        F.col("_metadata.file_block_start").alias("_block"),
        F.monotonically_increasing_id().alias("_row"),
        F.col("value").alias("line"))
    blocks = raw.groupBy("_path", "_block").agg(
        F.min("_row").alias("_first_row"),
        F.count(F.lit(1)).alias("_n"),
        F.sum(F.octet_length("line") + 1).alias("_bytes"),
        F.max("_size").alias("_size"))
    earlier = Window.partitionBy("_path").orderBy("_block").rowsBetween(
        Window.unboundedPreceding, -1)
    whole = Window.partitionBy("_path")
    blocks = blocks.select(
        F.col("_path").alias("_bpath"), F.col("_block").alias("_bblock"), "_first_row",
        F.coalesce(F.sum("_n").over(earlier), F.lit(0)).alias("_offset"),
        (F.max("_size").over(whole) - F.sum("_bytes").over(whole)).alias("_gap"))
    # A row for each split, so that no line has to move.
    joined = raw.join(F.broadcast(blocks), (F.col("_path") == F.col("_bpath"))
                      & (F.col("_block") == F.col("_bblock")))
    line_no = F.col("_offset") + (F.col("_row") - F.col("_first_row")) + 1
    # A stripped mark leaves a gap of 3 bytes, or 2 if the last line has no
    # line feed; without one the gap is 0 or -1.
    stripped = F.col("_gap").isin(_BOM_BYTES, _BOM_BYTES - 1)
    line = F.when((line_no == 1) & stripped, F.concat(F.lit(BOM), F.col("line"))).otherwise(
        F.col("line"))
    return joined.select("file_name", line_no.cast("bigint").alias("line_no"), line.alias("line"))


def read_delimited_folders(spark: SparkSession,
                           inputs: dict[str, tuple[str, Layout]]) -> dict[str, tuple[DataFrame, DataFrame]]:
    """Several folders, each with its own declared layout, for one job.

    Returns, per input name, (valid records with file_name and line_no,
    quarantined lines). The DataFrames belong to one plan when combined, so
    Spark schedules the scans together.
    """
    out = {}
    for name, (path, layout) in inputs.items():
        lines = scan_text_files(spark, path)
        out[name] = split_valid(lines, layout, keep=["file_name", "line_no"])
    return out
