"""Find the phrases whose words stand together more often than chance explains.

Phrases grow word by word from their first word. A phrase's score is at most that of a
pair that always stands together, which depends on how often the phrase's first and
last words occur: the rarer they are, the higher the bound. So phrases between rare
words are grown first. A language is settled when it has as many phrases as are asked
for and the last one's score is above the bound of all phrases not yet grown; for the
others, more frequent words are let in, in a few steps.

The texts are stored once as numbered words, which every growth step reads in parallel.
It first counts phrases by their hashes. Those that are frequent mark their places in a
table of a fixed size, and all phrases with a marked place are then counted exactly.
Phrases that share a hash or a place are counted for nothing, but none is missed.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterable, Iterator
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType
from xxhash import xxh64_intdigest

from gazetteer.operators.ordered import materialize
from gazetteer.operators.relational import top_k_per_group

UNKNOWN_LANGUAGE = "und"
#: Bits of a table of hashes (two megabytes).
TABLE_BITS = 1 << 24
#: Steps in which words are let in, from the rarest to all.
STEPS = 3
#: Tasks number the words of about so many bytes of text at a time.
CHUNK_BYTES = 8 << 20

_ENDS = b".,;:!?\n\x0b\x0c\r"
#: Lower-cases A-Z and turns every sign that ends a piece into a full stop.
_TO_PIECES = bytes(c + 32 if 65 <= c <= 90 else 46 if c in _ENDS else c for c in range(256))

CHUNKS = "lang string, words array<string>, hashes binary, ids binary"
HASHES = "hash bigint, ends boolean, n bigint"
PHRASES = "lang string, phrase string, n bigint, before string, after string"
_PHRASES = pa.schema([("lang", pa.string()), ("phrase", pa.string()), ("n", pa.int64()), ("before", pa.string()),
                      ("after", pa.string())])


def _word_hashes(lang: str, words: Iterable[bytes]) -> np.ndarray:
    """As Spark's ``xxhash64(lang, word)``."""
    seed = xxh64_intdigest(lang.encode(), 42)
    return np.fromiter((xxh64_intdigest(w, seed) for w in words), np.uint64)


def _longer(phrases: np.ndarray, words: np.ndarray) -> np.ndarray:
    """Hashes of phrases with one word more, from those of the phrases and the words."""
    mixed = phrases * np.uint64(0x9E3779B97F4A7C15) + words
    return mixed ^ (mixed >> np.uint64(32))


@F.arrow_udf(LongType())
def _phrase_hash(langs: pa.Array, phrases: pa.Array) -> pa.Array:
    """The hash of a phrase, as the tasks compute it from those of its words."""
    out = []
    for lang, phrase in zip(langs.to_pylist(), phrases.to_pylist()):
        hashes = _word_hashes(lang, phrase.encode().split(b" "))
        whole = hashes[:1]
        for i in range(1, len(hashes)):
            whole = _longer(whole, hashes[i:i + 1])
        out.append(whole.view(np.int64)[0])
    return pa.array(out, pa.int64())


def hash_table(hashes: DataFrame) -> np.ndarray:
    """A table of ``TABLE_BITS`` bits with those set where a ``hash`` has its place."""
    found = (hashes.select(F.pmod("hash", F.lit(TABLE_BITS)).alias("at"))
             .selectExpr("int(at div 64) AS cell", "shiftleft(1L, int(at % 64)) AS bit")
             .groupBy("cell").agg(F.bit_or("bit").alias("bits")).toArrow())
    table = np.zeros(TABLE_BITS // 64, np.int64)
    table[found["cell"].to_numpy()] = found["bits"].to_numpy()
    return table.view(np.uint64)


def is_in(table: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    at = hashes & np.uint64(TABLE_BITS - 1)
    return (table[at >> np.uint64(6)] >> (at & np.uint64(63)) & np.uint64(1)).astype(bool)


def _by_language(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple[str, list[bytes]]]:
    """Chunks of texts of one language."""
    held, size = defaultdict(list), 0
    for batch in batches:
        for lang, text in zip(batch.column(0).to_pylist(), batch.column(1)):
            held[lang].append(text.as_py())
            size += len(held[lang][-1])
            if size >= CHUNK_BYTES:
                yield from held.items()
                held, size = defaultdict(list), 0
    yield from held.items()


def _number_words(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Chunks of texts as the numbers of their words; 0 stands between pieces."""
    for lang, texts in _by_language(batches):
        words = b".".join(texts).translate(_TO_PIECES).replace(b".", b" . ").split()
        number = defaultdict(count().__next__)
        number[b"."]  # the first number, 0
        ids = np.fromiter(map(number.__getitem__, words), np.int32, len(words))
        known = pa.array(list(number), pa.binary()).cast(pa.string())
        yield pa.RecordBatch.from_arrays(
            [pa.array([lang]), pa.ListArray.from_arrays([0, len(known)], known),
             pa.array([_word_hashes(lang, number).tobytes()]), pa.array([ids.tobytes()])],
            ["lang", "words", "hashes", "ids"])


def _chunk(hashes: pa.Scalar, ids: pa.Scalar, pad: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes and numbers of a chunk's words, with ends of pieces around the numbers."""
    numbers = np.frombuffer(ids.as_buffer(), np.int32)
    return np.frombuffer(hashes.as_buffer(), np.uint64), np.concatenate([[0], numbers, np.zeros(pad, np.int64)])


def _count_words(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for lang, words, ids in zip(*batch.columns):
            n = np.bincount(np.frombuffer(ids.as_buffer(), np.int32), minlength=len(words))
            yield pa.RecordBatch.from_arrays(
                [pa.array([lang.as_py()] * (len(n) - 1), pa.string()), words.values.slice(1), pa.array(n[1:], pa.int64())],
                ["lang", "phrase", "n"])


def frequent_hashes(chunks: DataFrame, near: np.ndarray, frequent: np.ndarray, pairs: np.ndarray | None, sizes: range,
                    least: int) -> DataFrame:
    """``hash, ends`` of every phrase of so many words that occurs ``least`` times, and of
    few others. The first word must be in ``near``, the others in ``frequent``, and the
    first two in ``pairs``, if given. ``ends`` tells whether the last one is in ``near``."""
    tables = chunks.sparkSession.sparkContext.broadcast((near, frequent, pairs))

    def count_in(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        near, frequent, pairs = tables.value
        for batch in batches:
            for row in zip(*batch.columns):
                hashes, ids = _chunk(*row, sizes.stop)
                begins, follows = is_in(near, hashes), is_in(frequent, hashes)
                begins[0] = follows[0] = False
                places = np.flatnonzero(begins[ids])
                phrases = hashes[ids[places]]
                for size in range(2, sizes.stop):
                    last = ids[places + size - 1]
                    keep = follows[last]
                    places, phrases = places[keep], _longer(phrases[keep], hashes[last[keep]])
                    if size == 2 and pairs is not None:
                        keep = is_in(pairs, phrases)
                        places, phrases = places[keep], phrases[keep]
                    if size in sizes:
                        found, first, n = np.unique(phrases, return_index=True, return_counts=True)
                        yield pa.RecordBatch.from_arrays(
                            [pa.array(found.view(np.int64)), pa.array(begins[ids[places[first] + size - 1]]),
                             pa.array(n, pa.int64())], ["hash", "ends", "n"])

    counted = chunks.select("hashes", "ids").mapInArrow(count_in, HASHES)
    return counted.groupBy("hash").agg(F.bool_or("ends").alias("ends"), F.sum("n").alias("n")).where(F.col("n") >= least)


def _same(near: np.ndarray, phrase: np.ndarray, n: int) -> list[int]:
    """For each phrase, the one word that is near all its places, or 0."""
    order = np.argsort(phrase, kind="stable")
    starts = np.searchsorted(phrase[order], np.arange(n))
    low, high = np.minimum.reduceat(near[order], starts), np.maximum.reduceat(near[order], starts)
    return np.where(low == high, low, 0).tolist()


def count_phrases(chunks: DataFrame, table: np.ndarray, longest: int) -> DataFrame:
    """``lang, phrase, n, inside`` of all phrases whose hash is in the table, and of some
    others. ``inside`` tells whether all places of a phrase have the same word before
    them, or all the same word after them."""
    tables = chunks.sparkSession.sparkContext.broadcast(table)

    def count_in(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for lang, words, *row in zip(*batch.columns):
                hashes, ids = _chunk(*row, longest + 1)
                names = None
                places = np.flatnonzero(ids)
                phrases = hashes[ids[places]]
                for size in range(2, longest + 1):
                    last = ids[places + size - 1]
                    places, phrases = places[last > 0], _longer(phrases[last > 0], hashes[last[last > 0]])
                    chosen = places[is_in(tables.value, phrases)]
                    if not len(chosen):
                        continue
                    # Number the phrases by their words, one word after the other.
                    phrase = ids[chosen]
                    for i in range(1, size):
                        _, first, phrase, n = np.unique(phrase * len(hashes) + ids[chosen + i], return_index=True,
                                                        return_inverse=True, return_counts=True)
                    names = names or words.values.cast(pa.binary()).to_pylist()
                    texts = [b" ".join([names[i] for i in ids[p:p + size]]) for p in chosen[first].tolist()]
                    near = [[names[i] if i else None for i in _same(ids[chosen + d], phrase, len(n))] for d in (-1, size)]
                    yield pa.RecordBatch.from_arrays(
                        [pa.array([lang.as_py()] * len(n), pa.string()), pa.array(texts, pa.binary()).cast(pa.string()),
                         pa.array(n, pa.int64()), *[pa.array(c, pa.binary()).cast(pa.string()) for c in near]],
                        schema=_PHRASES)

    def same(c: str) -> Column:
        return F.coalesce((F.count(c) == F.count(F.lit(1))) & (F.min(c) == F.max(c)), F.lit(False))

    return (chunks.select("lang", "words", "hashes", "ids").mapInArrow(count_in, PHRASES).groupBy("lang", "phrase")
            .agg(F.sum("n").alias("n"), (same("before") | same("after")).alias("inside")))


@F.arrow_udf(LongType())
def _score(a: pa.Array, left: pa.Array, right: pa.Array, total: pa.Array) -> pa.Array:
    """In Python's integers, since the products may pass 64 bits."""
    rows = zip(*(c.to_pylist() for c in (a, left, right, total)))
    return pa.array([1000 * a * n // (l * r) for a, l, r, n in rows], pa.int64())


def _joined(words: Column, first: Column, size: Column) -> Column:
    return F.array_join(F.slice(words, first, size), " ")


def _grown(chunks: DataFrame, near: DataFrame, frequent: DataFrame, least: int, longest: int) -> DataFrame:
    """All frequent phrases that begin and end with words in ``near``, and some others,
    scored, but for those that only occur inside one longer phrase."""
    hashes = F.xxhash64("lang", "phrase").alias("hash")
    edges, inner = hash_table(near.select(hashes)), hash_table(frequent.select(hashes))
    pairs = materialize(frequent_hashes(chunks, edges, inner, None, range(2, 3), least))
    marked = hash_table(pairs.where("ends"))
    if longest > 2:
        longer = frequent_hashes(chunks, edges, inner, hash_table(pairs), range(3, longest + 1), least)
        marked = marked | hash_table(longer.where("ends"))
    found = count_phrases(chunks, marked, longest).where(F.col("n") >= least).withColumn("words", F.split("phrase", " "))
    size = F.size("words")
    cuts = materialize(found.select("lang", "phrase", "n", size.alias("size"), "inside", F.inline(F.transform(
        F.sequence(F.lit(1), size - 1), lambda k: F.struct(
            k.alias("k"), _joined(F.col("words"), F.lit(1), k).alias("left"),
            _joined(F.col("words"), k + 1, size).alias("right"))))))

    # The parts of a phrase may begin or end with more frequent words.
    parts = cuts.select("lang", F.explode(F.array("left", "right")).alias("phrase")).where(F.contains("phrase", F.lit(" "))).distinct()
    part_table = hash_table(parts.select(_phrase_hash("lang", "phrase").alias("hash")))
    counts = materialize(frequent.select("lang", "phrase", "n").unionByName(
        count_phrases(chunks, part_table, longest).select("lang", "phrase", "n")))
    left, right = (counts.select("lang", F.col("phrase").alias(side), F.col("n").alias(side[0])) for side in ("left", "right"))
    scored = (cuts.join(left, ["lang", "left"]).join(right, ["lang", "right"])
              .join(frequent.select("lang", "total").distinct(), "lang")
              .withColumn("score", _score("n", "l", "r", "total")))
    lowest = scored.groupBy("lang", "phrase", "size", "inside", "total", F.col("n").alias("a")).agg(
        F.min(F.struct("score", "k", "l", "r")).alias("cut"))
    return lowest.where(~F.col("inside") | (F.col("size") == longest)).select(
        "lang", "phrase", "a", "cut.l", "cut.r", F.col("total").alias("n"), "cut.score")


def find_collocations(documents: DataFrame, top: int = 2000, least: int = 100, longest: int = 5) -> DataFrame:
    """``lang, rank, phrase, a, l, r, n, score``: each language's ``top`` phrases.

    ``documents`` has ``text`` and ``lang``; other columns are left alone. A-Z are
    lower-cased, signs of punctuation and line ends cut a text into pieces, and phrases
    are 2 to ``longest`` successive words of one piece that occur at least ``least``
    times in the language (``a``). A cut of a phrase into a first part that occurs ``l``
    times and a rest that occurs ``r`` times gives the score 1000 * a * n / (l * r),
    rounded down, where ``n`` counts all words of the language; the lowest-scoring cut
    counts, the first of equals. Phrases that only ever occur inside the same longer
    phrase are left out, if that has no more than ``longest`` words.

    Ranks are by score and ``a``, highest first, then by phrase in the order of its
    UTF-8 bytes. Null and empty texts have no words, a null language is ``und``, and
    repeated rows count each time.
    """
    text = F.col("text").cast("binary")
    texts = documents.select(F.coalesce("lang", F.lit(UNKNOWN_LANGUAGE)).alias("lang"), text.alias("text")).where("text is not null")
    chunks = materialize(texts.mapInArrow(_number_words, CHUNKS))
    words = materialize(chunks.select("lang", "words", "ids").mapInArrow(_count_words, "lang string, phrase string, n bigint")
                        .groupBy("lang", "phrase").agg(F.sum("n").alias("n")))
    totals = words.groupBy("lang").agg(F.sum("n").alias("total"), F.max("n").alias("most"))
    frequent = materialize(words.where(F.col("n") >= least).join(totals, "lang"))
    order = [F.col("score").desc(), F.col("a").desc(), F.col("phrase").asc()]

    best, left = None, frequent
    for step in range(1, STEPS + 1):
        limit = F.floor(least * F.pow(F.col("most") / least, step / STEPS)) if step < STEPS else F.col("most")
        left = left.withColumn("limit", limit)
        grown = _grown(chunks, left.where(F.col("n") <= F.col("limit")), frequent, least, longest)
        # Words of settled languages may share a place in the table with those let in.
        limits = left.select("lang", "limit").distinct()
        found = materialize(top_k_per_group(grown.join(limits, "lang", "left_semi"), ["lang"], order, top))
        if step < STEPS:
            bound = F.expr("1000 * n div (limit + 1)")
            settled = (found.where(F.col("rank") == top).join(limits, "lang")
                       .where(F.col("score") > bound).select("lang"))
            found = found.join(settled, "lang", "left_semi")
            left = materialize(left.join(settled, "lang", "left_anti"))
        best = best.unionByName(found) if best else found
        if left.isEmpty():
            break
    return best.select("lang", F.col("rank").cast("bigint").alias("rank"), "phrase", "a", "l", "r", "n", "score")
