"""Turn landed lines into typed records by a declared layout.

``parse_lines`` keeps every input row and adds the decoded, typed fields and a
``reason`` column: null for a valid line, else the first rule the line breaks.
The valid records and the quarantine are two filters over that one projection,
so a job that needs both scans and splits the lines once.
"""

from __future__ import annotations

import functools

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gazetteer.functions import dialect
from gazetteer.sources.layouts import Field, Layout

REASON = "reason"
_RAW = "_raw_fields"


def _typed(text: Column, f: Field) -> Column:
    if f.kind in ("int", "bigint"):
        return dialect.integer_value(text, f.kind)
    if f.kind == "decimal":
        return dialect.decimal_value(text, f.precision, f.scale)
    return text


def _field_ok(text: Column, value: Column, f: Field) -> Column:
    if f.required and f.is_number:
        return value.isNotNull()
    if f.required:
        return text.isNotNull()
    if f.is_number:
        return text.isNull() | value.isNotNull()
    return F.lit(True)


@functools.lru_cache(maxsize=64)
def _parse_columns(layout: Layout, line_col: str, escapes: bool, context_id: str):
    """The generator, typed fields and reason of a layout, built once per
    Spark context: they are unresolved expression trees, so every DataFrame
    can share them, and building them costs hundreds of JVM calls."""
    del context_id
    line = F.col(line_col)
    if escapes:
        malformed, fields = dialect.is_malformed(line), dialect.split_fields(line)
    else:
        malformed, fields = F.lit(False), F.split(line, ",", -1)
    once = F.explode(F.array(F.struct(malformed.alias("malformed"), fields.alias("fields"))))
    texts: dict[str, Column] = {}
    values: dict[str, Column] = {}
    for pos, f in enumerate(layout.fields):
        raw = F.try_element_at(F.col(f"{_RAW}.fields"), F.lit(pos + 1))
        texts[f.name] = dialect.decode_field(raw) if escapes else raw
        values[f.name] = _typed(texts[f.name], f)

    size = F.size(F.col(f"{_RAW}.fields"))
    reason = F.when(F.col(f"{_RAW}.malformed"), F.lit("backslash")).when(
        (size != layout.width) if layout.exact else (size < layout.width), F.lit("field_count"))
    for name, names in layout.checks:
        ok = F.lit(True)
        for n in names:
            ok = ok & _field_ok(texts[n], values[n], layout.field(n))
        reason = reason.when(~ok, F.lit(name))
    typed = [values[f.name].alias(f.name) for f in layout.fields]
    return once.alias(_RAW), typed, reason.alias(REASON)


def parse_lines(lines: DataFrame, layout: Layout, line_col: str = "line",
                escapes: bool = True) -> DataFrame:
    """All rows of ``lines`` with the layout's typed fields and ``reason``.

    The reasons, in the order they are tested: ``backslash`` (the line ends in
    an unpaired backslash), ``field_count`` (not exactly the layout's number of
    fields; a blank line has one empty field), then the layout's own checks.
    Typed fields are only meaningful where ``reason`` is null.

    With ``escapes=False`` the line is split at every comma and fields are
    taken as written: ``\\,`` ends a field and ``\\N`` is text. This reads
    files written by tools that do not escape, and reproduces readers that
    ignore the escapes.

    Each line is split and decoded once, by a one-row generator: the optimizer
    pushes filters on ``reason`` through projections by inlining them, which
    would repeat the split for every field that a check reads, but it cannot
    push a filter below the generator that produces its input.
    """
    context = lines.sparkSession.sparkContext.applicationId
    once, typed, reason = _parse_columns(layout, line_col, escapes, context)
    staged = lines.select("*", once)
    return staged.select(*lines.columns, *typed, reason)


def valid_records(lines: DataFrame, layout: Layout, keep: list[str] | None = None,
                  line_col: str = "line", escapes: bool = True) -> DataFrame:
    """One typed row per valid line; ``keep`` lists input columns to carry."""
    keep = list(keep or [])
    parsed = parse_lines(lines, layout, line_col, escapes)
    return parsed.where(F.col(REASON).isNull()).select(*keep, *layout.names)


def invalid_lines(lines: DataFrame, layout: Layout, keep: list[str] | None = None,
                  line_col: str = "line", escapes: bool = True) -> DataFrame:
    """One row per invalid line: the ``keep`` columns, the line and its reason."""
    keep = list(keep or [])
    parsed = parse_lines(lines, layout, line_col, escapes)
    return parsed.where(F.col(REASON).isNotNull()).select(*keep, line_col, REASON)


def split_parsed(parsed: DataFrame, layout: Layout, keep: list[str],
                 line_col: str = "line") -> tuple[DataFrame, DataFrame]:
    """(valid records, quarantined lines) of rows from :func:`parse_lines`."""
    good = parsed.where(F.col(REASON).isNull()).select(*keep, *layout.names)
    bad = parsed.where(F.col(REASON).isNotNull()).select(*keep, line_col, REASON)
    return good, bad


def split_valid(lines: DataFrame, layout: Layout, keep: list[str],
                line_col: str = "line") -> tuple[DataFrame, DataFrame]:
    """(valid records, quarantined lines) from one shared projection."""
    return split_parsed(parse_lines(lines, layout, line_col), layout, keep, line_col)
