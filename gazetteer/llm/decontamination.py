"""Find passages of benchmark items in documents with a Wu-Manber search.

The search works on words. The test strings are windows of consecutive words of
the items; their words are few enough per window, and the alphabet (all words)
is large, so a shift table over blocks of words lets the search pass over most
of a text in steps of almost a window:

* ``shift``: for the block of words that ends at the current place, how far the
  search may move without passing the end of an occurrence;
* ``strings``: where the shift is 0, the windows that end in this block, by
  their first word;
* a direct comparison confirms each occurrence.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterable

import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_UPPER = bytes(range(0x41, 0x5B))
_WORD = set(range(0x30, 0x3A)) | set(range(0x61, 0x7B)) | set(range(0x80, 0x100))
#: Lower-cases A-Z and turns every other ASCII character that is neither a letter
#: nor a digit into a space.
_TO_WORDS = bytes(c + 32 if c in _UPPER else c if c in _WORD else 32 for c in range(256))

#: Items are searched in blocks of so many bytes of text, one after the other,
#: which bounds the tables that are sent to the executors.
ITEM_BYTES = 4 << 20


def words_of(text: bytes) -> list[bytes]:
    return text.translate(_TO_WORDS).split()


class WindowSearch:
    """Occurrences of all test strings of one length (in words)."""

    def __init__(self, length: int, windows: Iterable[tuple[str | None, list[bytes], int]]):
        self.length, self.block = length, min(3, length)
        self.most = length - self.block + 1
        self.shift: dict[tuple, int] = {}
        strings: dict[tuple, dict[bytes, list]] = defaultdict(lambda: defaultdict(list))
        for item, words, start in windows:
            for end in range(self.block, length + 1):
                key = tuple(words[start + end - self.block:start + end])
                self.shift[key] = min(self.shift.get(key, self.most), length - end)
            strings[key][words[start]].append((item, words, start))
        self.strings = {k: dict(v) for k, v in strings.items()}

    def find(self, words: list[bytes]) -> Iterable[tuple[int, str | None]]:
        """(first word, item) of every occurrence."""
        length, block, most, shift = self.length, self.block, self.most, self.shift
        end = length
        while end <= len(words):
            key = tuple(words[end - block:end])
            step = shift.get(key, most)
            if step:
                end += step
                continue
            start = end - length
            for item, own, at in self.strings[key].get(words[start], ()):
                if own[at:at + length] == words[start:end]:
                    yield start, item
            end += 1


def build_searches(items: Iterable[tuple[str | None, bytes]], window: int) -> list[WindowSearch]:
    """One search per window length: ``window`` words, or all of a shorter item."""
    by_length = defaultdict(list)
    for item, text in items:
        words = words_of(text)
        length = min(window, len(words))
        by_length[length] += [(item, words, i) for i in range(len(words) - length + 1) if length]
    return [WindowSearch(n, windows) for n, windows in sorted(by_length.items()) if n]


def search_text(text: bytes, searches: list[WindowSearch], known: list[dict]) -> dict:
    """Number of words, spans of words inside an occurrence (``known`` ones
    included) and items found."""
    words = words_of(text)
    hit, items = None, set()
    for span in known:
        hit = hit or bytearray(len(words))
        hit[span["start"]:span["end"]] = b"\1" * (span["end"] - span["start"])
    for search in searches:
        for start, item in search.find(words):
            hit = hit or bytearray(len(words))
            hit[start:start + search.length] = b"\1" * search.length
            items.add(item)
    spans, end = [], 0
    while hit and (start := hit.find(1, end)) >= 0:
        end = hit.find(0, start)
        end = len(hit) if end < 0 else end
        spans.append({"start": start, "end": end})
    return {"n_words": len(words), "spans": spans, "items": sorted(i for i in items if i is not None)}


FOUND = "struct<n_words: bigint, spans: array<struct<start: int, end: int>>, items: array<string>>"
_FOUND = pa.struct([("n_words", pa.int64()),
                    ("spans", pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32())]))),
                    ("items", pa.list_(pa.string()))])


def _search_udf(searches: Broadcast):
    """Adds what one block of items finds to what earlier blocks have found."""
    @F.arrow_udf(FOUND)
    def search(texts: pa.Array, found: pa.Array) -> pa.Array:
        out = []
        for text, before in zip(texts, found):
            known = before.as_py() or {"spans": [], "items": []}
            now = search_text(text.as_py() or b"", searches.value, known["spans"])
            now["items"] = sorted({*now["items"], *known["items"]})
            out.append(now)
        return pa.array(out, _FOUND)

    return search


def find_passages(documents: DataFrame, benchmark: DataFrame, window: int = 13) -> DataFrame:
    """``documents`` with ``n_words``, ``spans`` and ``items``.

    Both tables have ``text``; ``benchmark`` also has ``item_id``. Words are runs
    of ASCII letters and digits and of all characters beyond ASCII, with A-Z
    lower-cased. An item's windows are its runs of ``window`` words; an item with
    fewer words, but not none, is one window. ``spans`` are the ranges of
    document words, end exclusive, that lie inside any occurrence of a window;
    ``items`` are the ids, as sorted strings, of the items that occur.

    Null texts have no words. Repeated items change nothing. An item without an
    id marks words but is not listed. Columns named like the new ones are
    replaced.
    """
    spark = documents.sparkSession
    size = benchmark.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = 1 + size // ITEM_BYTES
    found = documents.withColumn("_found", F.lit(None).cast(FOUND))
    items = benchmark.select(F.col("item_id").cast("string"), F.col("text").cast("binary")).where("text is not null")
    for block in range(blocks):
        rows = items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == block).distinct()
        searches = build_searches([(r[0], bytes(r[1])) for r in rows.toLocalIterator()], window)
        search = _search_udf(spark.sparkContext.broadcast(searches))
        found = found.withColumn("_found", search(F.col("text").cast("binary"), F.col("_found")))
    return found.withColumns({c: F.col(f"_found.{c}") for c in ("n_words", "spans", "items")}).drop("_found")


def n_hit() -> Column:
    """Number of document words in ``spans``."""
    return F.aggregate("spans", F.lit(0).cast("bigint"), lambda n, s: n + s["end"] - s["start"])


def contaminated(one_in: int = 20) -> Column:
    """Whether at least one in ``one_in`` words is from a benchmark passage."""
    return (n_hit() > 0) & (n_hit() * one_in >= F.col("n_words"))
