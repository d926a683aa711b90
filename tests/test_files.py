"""Reading delivered text files and writing tab-separated reports."""

import os

import pytest
from gazetteer.sources.text_files import scan_text_files


def _write(folder, name, data: bytes):
    os.makedirs(folder, exist_ok=True)
    with open(os.path.join(folder, name), "wb") as fh:
        fh.write(data)


def test_scan_keeps_bom_blank_lines_and_numbers(spark, scratch):
    folder = f"{scratch}/in"
    # Made-up files: one starting with a byte order mark, one without a final
    # line feed, one with a mark that is not at the start.
    _write(folder, "one.txt", "\ufeffID,Name\n1,a\n\n3,c\n".encode())
    _write(folder, "two.txt", "x\n\ufeffy\nz".encode())
    got = sorted((r.file_name, r.line_no, r.line) for r in scan_text_files(spark, folder).collect())
    assert got == [("one.txt", 1, "\ufeffID,Name"), ("one.txt", 2, "1,a"), ("one.txt", 3, ""),
                   ("one.txt", 4, "3,c"), ("two.txt", 1, "x"), ("two.txt", 2, "\ufeffy"),
                   ("two.txt", 3, "z")]


def test_line_numbers_across_splits(spark, scratch):
    folder = f"{scratch}/big"
    lines = [f"{i},name{i}" for i in range(1, 20001)]
    _write(folder, "big.txt", ("\ufeff" + "\n".join(lines) + "\n").encode())
    spark.conf.set("spark.sql.files.maxPartitionBytes", "16k")
    try:
        df = scan_text_files(spark, folder)
        assert df.rdd.getNumPartitions() > 1
        got = {r.line_no: r.line for r in df.collect()}
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
    assert len(got) == len(lines)
    assert got[1] == "\ufeff1,name1"
    assert all(got[i] == lines[i - 1] for i in range(2, len(lines) + 1))


def test_lines_are_numbered_where_they_are_read(spark, scratch):
    """Without a shuffle of the lines, whatever Spark knows of their size."""
    with open(f"{scratch}/a.txt", "w") as f:
        f.write("x\ny\n")
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        assert "SortMergeJoin" not in scan_text_files(spark, scratch)._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
