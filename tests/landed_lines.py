"""Made-up landed lines as DataFrames."""

import datetime as dt

UTC = dt.timezone.utc


def ts(text: str) -> dt.datetime:
    return dt.datetime.fromisoformat(text).replace(tzinfo=UTC)


CITY_LINES_SCHEMA = ("file_name string, line_no bigint, line string, as_of timestamp, "
                     "received_at timestamp")


def city_lines(spark, rows):
    """rows: (file_name, line_no, line, as_of text, received_at text)."""
    return spark.createDataFrame(
        [(f, n, line, ts(a), ts(r)) for f, n, line, a, r in rows], CITY_LINES_SCHEMA)


def ref_lines(spark, lines, file_name="countries.txt"):
    return spark.createDataFrame(
        [(file_name, i + 1, line) for i, line in enumerate(lines)],
        "file_name string, line_no bigint, line string")
