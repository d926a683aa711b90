"""Declared layouts of the three landed files.

The files carry no header that a reader could trust and no schema, so each
layout names the fields by position and gives their types. Nothing is ever
inferred. Each layout also lists, in order, the checks a line must pass after
the two structural ones (no unpaired trailing backslash, exact field count);
the name of the first failing check is the quarantine reason.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import types as T


@dataclass(frozen=True)
class Field:
    name: str
    kind: str = "text"  # text, int, bigint or decimal
    precision: int = 0
    scale: int = 0
    required: bool = False  # a null value makes the line invalid

    @property
    def spark_type(self) -> T.DataType:
        if self.kind == "text":
            return T.StringType()
        if self.kind == "int":
            return T.IntegerType()
        if self.kind == "bigint":
            return T.LongType()
        return T.DecimalType(self.precision, self.scale)

    @property
    def is_number(self) -> bool:
        return self.kind != "text"


@dataclass(frozen=True)
class Layout:
    name: str
    fields: tuple[Field, ...]
    # (reason, field names): a line fails ``reason`` when one of the fields is
    # required and null, or holds malformed or out-of-range number text.
    checks: tuple[tuple[str, tuple[str, ...]], ...] = field(default_factory=tuple)
    # False: a line may carry more fields than the layout reads.
    exact: bool = True

    @property
    def width(self) -> int:
        return len(self.fields)

    @property
    def names(self) -> list[str]:
        return [f.name for f in self.fields]

    def field(self, name: str) -> Field:
        for f in self.fields:
            if f.name == name:
                return f
        raise KeyError(name)

    def schema(self) -> T.StructType:
        return T.StructType([T.StructField(f.name, f.spark_type, True) for f in self.fields])


CITY = Layout(
    "city",
    (
        Field("id", "bigint", required=True),
        Field("name"),
        Field("country_code"),
        Field("district"),
        Field("population", "int", required=True),
    ),
    checks=(("id", ("id",)), ("population", ("population",))),
)

_COUNTRY_NUMBERS = (
    "surface_area",
    "independence_year",
    "population",
    "life_expectancy",
    "gnp",
    "gnp_previous",
    "capital_id",
)

COUNTRY = Layout(
    "country",
    (
        Field("country_code", required=True),
        Field("country_name"),
        Field("continent"),
        Field("region"),
        Field("surface_area", "decimal", 10, 2),
        Field("independence_year", "int"),
        Field("population", "bigint"),
        Field("life_expectancy", "decimal", 3, 1),
        Field("gnp", "decimal", 10, 2),
        Field("gnp_previous", "decimal", 10, 2),
        Field("local_name"),
        Field("government_form"),
        Field("head_of_state"),
        Field("capital_id", "bigint"),
        Field("code2"),
    ),
    checks=(("country_code", ("country_code",)), ("number", _COUNTRY_NUMBERS)),
)

COUNTRY_LANGUAGE = Layout(
    "country_language",
    (
        Field("country_code", required=True),
        Field("language"),
        Field("is_official"),
        Field("percentage", "decimal", 4, 1),
    ),
    checks=(("country_code", ("country_code",)), ("number", ("percentage",))),
)

# Header line that some city files start with.
CITY_HEADER = "ID,Name,CountryCode,District,Population"

# The leading fields alone: with ``escapes=False`` a comma inside
# a name shifts every later field, so only these positions can be read.
COUNTRY_NAME = Layout(
    "country_name",
    (Field("country_code", required=True), Field("country_name")),
    checks=(("country_code", ("country_code",)),),
    exact=False,
)

COUNTRY_LANGUAGE_NAME = Layout(
    "country_language_name",
    (Field("country_code", required=True), Field("language"), Field("is_official")),
    checks=(("country_code", ("country_code",)),),
    exact=False,
)
