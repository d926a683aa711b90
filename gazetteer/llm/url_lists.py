"""Judge URLs by rules for sites and by a list of single addresses.

Rules and list are looked up together by key: a URL asks for its own canonical
address and for every (parent site, path start) that a rule could name. A blocked
Bloom filter of all listed keys turns most questions away where the URLs are read;
what it lets pass meets the list itself in a hash join, which removes the false
positives.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gazetteer.operators.ordered import materialize

#: The filter never grows beyond this; a longer list makes it pass more questions
#: to the join, which still answers them rightly.
FILTER_BYTES = 32 << 20
#: A block is one cache line of eight 64-bit words; a key sets one bit in each.
WORDS = 8


def host_of(url: Column) -> Column:
    """What follows the first ``://`` up to ``/``, ``?``, ``#`` or the end, with
    A-Z lower-cased; empty without ``://``."""
    found = F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1)
    return F.coalesce(F.translate(found, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"), F.lit(""))


def path_of(url: Column) -> Column:
    """What follows the host up to ``?``, ``#`` or the end."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def canonical(host: Column, path: Column) -> Column:
    """One form for addresses that usually show the same page: no scheme, query,
    fragment, leading ``www.`` or closing ``/``."""
    return F.concat(F.regexp_replace(host, r"^www\.", ""), F.regexp_replace(path, "/+$", ""))


def _bits(key: Column) -> list[Column]:
    """The bit that a key sets in each word of its block, as masks."""
    spread = F.xxhash64(key, F.lit("bits"))
    return [F.call_function("shiftleft", F.lit(1).cast("bigint"),
                            F.shiftrightunsigned(spread, 6 * w).bitwiseAND(63).cast("int")) for w in range(WORDS)]


def bloom_filter(keys: DataFrame) -> np.ndarray:
    """Blocked Bloom filter of the column ``key``, built where the keys are: an
    array of blocks, with about 16 bits a key up to ``FILTER_BYTES``."""
    n = keys.count()
    blocks = int(min(max(n * 2 // (8 * WORDS), 1), FILTER_BYTES // (8 * WORDS)))
    words = [f"w{w}" for w in range(WORDS)]
    rows = (keys.select(F.pmod(F.xxhash64("key"), F.lit(blocks)).alias("block"),
                        *[b.alias(w) for b, w in zip(_bits(F.col("key")), words)])
            .groupBy("block").agg(*[F.bit_or(w).alias(w) for w in words]))
    table = np.zeros((blocks, WORDS), dtype=np.int64)
    for row in rows.toLocalIterator():
        table[row["block"]] = row[1:]
    return table


def judge_urls(pages: DataFrame, rules: Sequence[tuple[str, str]], listed: DataFrame) -> DataFrame:
    """``pages`` with ``host``, ``path``, ``rule``, ``is_listed`` and ``verdict``.

    ``rules`` are pairs of a site with the start of a path, such as
    ``example.com/en/``, and a verdict. A rule fits its host and all subdomains if
    the URL's path begins with the rule's; of those that fit, the longest gives
    the verdict. Where none fits, an address whose canonical form is in the column
    ``address`` of ``listed`` is blocked, and others are allowed.

    A null URL, or one without ``://``, has an empty host and path; no rule fits
    it, and it is allowed. Repeated list entries change nothing. Columns named
    like the new ones are replaced.
    """
    spark = pages.sparkSession
    new = ("host", "path", "rule", "is_listed", "verdict")
    urls = pages.drop(*new).withColumns({"host": host_of(F.col("url")), "path": path_of(F.col("url"))})
    stated = spark.createDataFrame([(f"rule {r}", r, v) for r, v in rules], "key string, rule string, rule_verdict string")
    entries = materialize(listed.select(F.concat(F.lit("page "), "address").alias("key")).where("key is not null")
                          .distinct().select("key", F.lit(None).cast("string").alias("rule"),
                                             F.lit(None).cast("string").alias("rule_verdict")).unionByName(stated))
    table = spark.sparkContext.broadcast(bloom_filter(entries))

    @F.arrow_udf("boolean")
    def may_be_listed(block: pa.Array, *bits: pa.Array) -> pa.Array:
        rows = table.value[np.asarray(block) % len(table.value)]
        masks = np.column_stack([np.asarray(b) for b in bits])
        return pa.array((rows & masks == masks).all(axis=1))

    starts = sorted({len(r) - r.find("/") for r, _ in rules})
    labels = F.split("host", r"\.")
    depths = F.array(*[F.lit(n) for n in sorted({r.split("/")[0].count(".") + 1 for r, _ in rules})]).cast("array<int>")
    sites = F.transform(F.filter(depths, lambda n: n <= F.size(labels)),
                        lambda n: F.array_join(F.slice(labels, -n, n), "."))
    fitting = F.filter(F.array(*[F.lit(n) for n in starts]).cast("array<int>"), lambda n: n <= F.length("path"))
    asked = F.flatten(F.transform(sites, lambda site: F.transform(
        fitting, lambda n: F.concat(F.lit("rule "), site, F.substring(F.col("path"), F.lit(1), n)))))
    questions = (urls.where("host != ''").select("host", "path").distinct()
                 .select("host", "path", F.explode(F.array_append(
                     asked, F.concat(F.lit("page "), canonical(F.col("host"), F.col("path"))))).alias("key")))
    blocks = F.lit(len(table.value))
    possible = questions.where(may_be_listed(F.pmod(F.xxhash64("key"), blocks), *_bits(F.col("key"))))
    answers = materialize(
        possible.join(entries, "key").groupBy("host", "path")
        .agg(F.max(F.when(F.col("rule").isNotNull(), F.struct(F.length("rule"), "rule", "rule_verdict"))).alias("best"),
             F.bool_or(F.col("rule").isNull()).alias("is_listed")))
    return (urls.join(answers, ["host", "path"], "left")
            .withColumns({"rule": F.col("best.rule"), "is_listed": F.coalesce("is_listed", F.lit(False))})
            .withColumn("verdict", F.coalesce(
                F.col("best.rule_verdict"), F.when(F.col("is_listed"), "block").otherwise("allow")))
            .drop("best"))
