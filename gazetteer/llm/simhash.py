"""Near duplicates by SimHash fingerprints that differ in at most two bits.

A 64-bit fingerprint is cut into a high and a low half of 32 bits. If two
fingerprints differ in at most two bits, one of these holds:

* the high halves are equal, and the low halves differ in at most two bits;
* the high halves differ in one bit, and the low halves in at most one;
* the high halves differ in two bits, and the low halves are equal.

The halves that differ in one bit are found through variants with one bit
deleted: of two such halves, one has the bit and the other lacks it, so they
meet where the first is indexed without it. What else must be nearly equal is
again cut into one more piece than it has differing bits, of which one piece is
equal and joins the key. All candidates thus come from joins on equal keys of 43
bits and more, and a key's rows are few even where thousands of near copies
share a half.
"""

from __future__ import annotations

from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from gazetteer.llm.components import components
from gazetteer.operators.ordered import materialize

SEED = 42
#: Shingles whose bits are counted at once; bounds memory for very long texts.
BLOCK = 1 << 18


def text_fingerprint(text: bytes, shingle: int) -> int:
    """Bit i is set if more than half of the hashes of all shingles have it."""
    words = text.lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum([len(w) + 1 for w in words]) - 1
    starts = np.concatenate(([0], ends[:-1] + 1))
    last = max(len(words) - shingle, 0)
    starts, ends = starts[:last + 1], ends[min(shingle, len(words)) - 1:]
    counts = np.zeros(64, dtype=np.int64)
    for at in range(0, last + 1, BLOCK):
        parts = map(joined.__getitem__, map(slice, starts[at:at + BLOCK].tolist(), ends[at:at + BLOCK].tolist()))
        hashes = np.fromiter(map(xxh64_intdigest, parts, repeat(SEED)), dtype="<u8")
        bits = np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        counts += bits.sum(axis=0, dtype=np.int64)
    return int(np.packbits(counts * 2 > last + 1, bitorder="little").view("<i8")[0])


def fingerprint(text: Column, shingle: int = 3) -> Column:
    """SimHash of the word shingles of ``text`` as a signed 64-bit number.

    A-Z are lower-cased and words end at ASCII white space. A text shorter than
    a shingle is hashed whole; one without words, or null, has fingerprint 0.
    """
    @F.arrow_udf("bigint")
    def simhash(texts: pa.Array) -> pa.Array:
        return pa.array([text_fingerprint(t.as_py() or b"", shingle) for t in texts], pa.int64())

    return simhash(text.cast("binary"))


def _pieces(half: str, widths: tuple[int, ...]) -> list[str]:
    found, at = [], 0
    for width in widths:
        found.append(f"(shiftrightunsigned({half}, {at}) & {(1 << width) - 1})")
        at += width
    return found


def fingerprint_links(prints: DataFrame) -> DataFrame:
    """Pairs ``a, b`` of the distinct values of ``print`` that differ in one or
    two bits. A pair may occur more than once."""
    halves = prints.select(
        "print", F.expr("shiftrightunsigned(print, 32)").alias("high"),
        F.expr("print & 4294967295").alias("low"))

    # Key: which rule and piece it is from, then the equal half, then the equal piece.
    equal = [f"named_struct('rule', {rule * 3 + i}, 'half', {half}, 'piece', {piece})"
             for rule, (half, other) in enumerate((("high", "low"), ("low", "high")))
             for i, piece in enumerate(_pieces(other, (11, 11, 10)))]
    same = halves.select("print", F.explode(F.expr(f"array({', '.join(equal)})")).alias("key"))

    def variants(bit: int) -> DataFrame:
        """Fingerprints whose high half has (1) or lacks (0) a bit, indexed
        without it, once for each bit and each piece of the low half."""
        low = ", ".join(_pieces("low", (16, 16)))
        keys = F.expr(f"""
            flatten(transform(
                filter(sequence(0, 31), i -> getbit(high, i) = {bit}),
                i -> transform(array({low}), (piece, j) -> named_struct(
                    'rule', 6 + 2 * i + j, 'half', high - {bit} * shiftleft(1L, i), 'piece', piece))))""")
        return halves.select("print", F.explode(keys).alias("key"))

    def pairs(left: DataFrame, right: DataFrame, once: str) -> DataFrame:
        packed = F.expr("shiftleft(key.half, 31) | shiftleft(key.piece, 7) | key.rule")
        return (left.select(F.col("print").alias("a"), packed.alias("key"))
                .join(right.select(F.col("print").alias("b"), packed.alias("key")), "key")
                .where(f"bit_count(a ^ b) <= 2 and {once}").select("a", "b"))

    return pairs(same, same, "a < b").unionByName(pairs(variants(0), variants(1), "a != b"))


def near_duplicates(documents: DataFrame, shingle: int = 3) -> DataFrame:
    """``doc_id, print, component_id`` for each row of ``documents``.

    ``print`` is the fingerprint of ``text``. Documents are linked if their
    fingerprints differ in at most two bits, and ``component_id`` is the
    smallest ``doc_id`` that links lead to. Equal fingerprints are one node of
    the graph, however many documents have them. Texts without words share
    fingerprint 0. A component of rows without ids has no ``component_id``.
    """
    rows = materialize(documents.select("doc_id", fingerprint(F.col("text"), shingle).alias("print")))
    prints = materialize(rows.groupBy("print").agg(F.min("doc_id").alias("first_id")))
    joined = components(fingerprint_links(prints))
    grouped = prints.join(joined.withColumnRenamed("node", "print"), "print", "left").select(
        "print", "first_id", F.coalesce("component", "print").alias("component"))
    first = grouped.groupBy("component").agg(F.min("first_id").alias("component_id"))
    ids = materialize(grouped.join(first, "component").select("print", "component_id"))
    return rows.join(ids, "print").select("doc_id", "print", "component_id")


def first_of_each(documents: DataFrame, shingle: int = 3) -> DataFrame:
    """``documents`` with only the smallest ``doc_id`` of each group of near
    duplicates; rows that repeat this id all stay, and so do rows without id."""
    marked = near_duplicates(documents, shingle)
    dropped = marked.where("doc_id != component_id").select("doc_id")
    return documents.join(dropped, "doc_id", "left_anti")
