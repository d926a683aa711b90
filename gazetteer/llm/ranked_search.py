"""Find the documents that answer each of a set of queries best.

A document's score for a query is an inner product: a weight for each of its terms,
which falls as the term gets frequent in the document and in the corpus, summed over
the query's terms. Every task keeps its documents' weights in ball trees. A ball's
centre and radius bound the scores of all documents in it, so the search opens the
most promising ball first and stops when no other can hold a document that belongs
among the best. Texts differ in many terms, most of them foreign to a query, so a ball
also has a radius along each term, and the lower of the two bounds counts. Scores
themselves are integers and exact; only the bounds are floating-point, and they are
rounded up.
"""

from __future__ import annotations

import heapq
import math
from collections import Counter
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gazetteer.llm.decontamination import words_of
from gazetteer.operators.ordered import materialize
from gazetteer.operators.relational import top_k_per_group

#: Queries are searched in blocks of about so many bytes of text, which bounds the
#: number of different terms, and with it the size of a tree.
QUERY_BYTES = 64 << 10
#: Share by which a bound is raised to make up for rounding.
SLACK = 1e-9

#: How a term's weight grows with its count, and how much a long text lowers it.
LENGTH_SHARE = 75

TERMS = "doc_id bigint, n bigint, terms array<int>, counts array<int>"
HITS = "query int, doc_id bigint, score bigint"


class BallTree:
    """Documents as sparse rows of non-negative integers, each with one entry at least."""

    def __init__(self, ids: np.ndarray, sizes: np.ndarray, terms: np.ndarray, values: np.ndarray, n_terms: int,
                 leaf_rows: int):
        self.n_terms, self.leaf_rows = n_terms, leaf_rows
        self.ids, self.terms, self.values = ids, terms, values
        self.starts = np.concatenate([[0], np.cumsum(sizes)])
        centres, edges, self.radii = [], [], []
        #: First and last row of each ball, and its two halves, if it has any.
        self.rows: list[tuple[int, int]] = []
        self.halves: list[tuple[int, int] | None] = []
        self._add(0, len(ids), centres, edges)
        self.radii = np.array(self.radii)
        #: By term: the balls' centres, and how far the balls reach.
        self.centres, self.edges = np.array(centres).T.copy(), np.array(edges).T.copy()

    def _dot(self, first: int, last: int, vector: np.ndarray) -> np.ndarray:
        """Inner products of rows with a dense vector."""
        at, end = self.starts[first], self.starts[last]
        return np.add.reduceat(vector[self.terms[at:end]] * self.values[at:end], self.starts[first:last] - at)

    def _row(self, row: int) -> np.ndarray:
        dense = np.zeros(self.n_terms)
        part = slice(self.starts[row], self.starts[row + 1])
        dense[self.terms[part]] = self.values[part]
        return dense

    def _reorder(self, first: int, order: np.ndarray) -> None:
        rows = first + order
        sizes = self.starts[rows + 1] - self.starts[rows]
        ends = np.cumsum(sizes)
        entries = np.arange(ends[-1]) + np.repeat(self.starts[rows] - (ends - sizes), sizes)
        part = slice(self.starts[first], self.starts[first + len(order)])
        self.terms[part], self.values[part] = self.terms[entries], self.values[entries]
        self.ids[first:first + len(order)] = self.ids[rows]
        self.starts[first + 1:first + len(order) + 1] = self.starts[first] + ends

    def _add(self, first: int, last: int, centres: list, edges: list) -> int:
        """Add the ball of some rows, halved until it is small, and return its number."""
        part = slice(self.starts[first], self.starts[last])
        values = self.values[part].astype(float)
        centre = np.bincount(self.terms[part], values, self.n_terms) / (last - first)
        squares = np.add.reduceat(values * values, self.starts[first:last] - self.starts[first])
        away = squares - 2 * self._dot(first, last, centre) + centre @ centre
        ball = len(self.rows)
        edge = np.zeros(self.n_terms)
        np.maximum.at(edge, self.terms[part], values)
        centres.append(centre)
        edges.append(edge)
        # The difference of large squares is wrong by a tiny share of them at most.
        self.radii.append(math.sqrt(max(away.max(), 0) + SLACK * (squares.max() + centre @ centre)))
        self.rows.append((first, last))
        self.halves.append(None)
        if last - first > self.leaf_rows:
            # Halve along the line between two rows that are far apart.
            one = self._row(first + int(away.argmax()))
            other = self._row(first + int((squares - 2 * self._dot(first, last, one)).argmax()))
            self._reorder(first, np.argsort(self._dot(first, last, one - other), kind="stable"))
            middle = (first + last) // 2
            self.halves[ball] = (self._add(first, middle, centres, edges),
                                 self._add(middle, last, centres, edges))
        return ball

    def search(self, terms: np.ndarray, counts: np.ndarray, best: list[tuple[int, int]], k: int) -> list[tuple[int, int]]:
        """``best`` with the documents of this tree: the ``k`` first by (-score, id)."""
        round_ball = counts @ self.centres[terms] + math.sqrt(float(counts @ counts)) * self.radii
        bounds = (np.minimum(round_ball, counts @ self.edges[terms]) * (1 + SLACK)).tolist()
        query = np.zeros(self.n_terms, np.int64)
        query[terms] = counts
        queue = [(-bounds[0], 0)]
        while queue:
            top, ball = heapq.heappop(queue)
            if len(best) == k and -top < -best[-1][0]:
                break
            if halves := self.halves[ball]:
                for half in halves:
                    heapq.heappush(queue, (-bounds[half], half))
                continue
            first, last = self.rows[ball]
            scores = self._dot(first, last, query)
            wanted = np.flatnonzero(scores >= (-best[-1][0] if len(best) == k else 1))
            found = zip((-scores[wanted]).tolist(), self.ids[first + wanted].tolist())
            best = heapq.nsmallest(k, [*best, *found])
        return best


def _count_terms(vocabulary: Broadcast):
    """For each text with any word, its length and how often it has each known term."""
    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number = vocabulary.value
        for batch in batches:
            rows = []
            for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                if words := words_of(text.as_py() or b""):
                    found = Counter(filter(None, map(number.get, words)))
                    rows.append((doc_id, len(words), list(found), list(found.values())))
            columns = list(zip(*rows)) or [[]] * 4
            yield pa.RecordBatch.from_arrays(
                [pa.array(c, t) for c, t in zip(columns, (
                    pa.int64(), pa.int64(), pa.list_(pa.int32()), pa.list_(pa.int32())))],
                ["doc_id", "n", "terms", "counts"])

    return count


def _trees(batches: Iterable[pa.RecordBatch], weights: np.ndarray, n_docs: int, n_all: int, tree_rows: int,
           leaf_rows: int) -> Iterator[BallTree]:
    """Trees over the rows of ``TERMS``, whose entries are the terms' shares of a score."""
    for batch in batches:
        for at in range(0, len(batch), tree_rows):
            part = batch.slice(at, tree_rows)
            # Python's integers, since a product of corpus sizes may pass 64 bits.
            norms = np.array([100 - LENGTH_SHARE + LENGTH_SHARE * n * n_docs // n_all for n in part.column(1).to_pylist()],
                             np.int64)
            sizes = part.column(2).value_lengths().to_numpy()
            terms = part.column(2).flatten().to_numpy().copy()
            counts = part.column(3).flatten().to_numpy().astype(np.int64)
            shares = 1_000_000_000 * counts // (1000 * counts + 8 * np.repeat(norms, sizes))
            yield BallTree(part.column(0).to_numpy().copy(), sizes, terms, shares * weights[terms], len(weights), leaf_rows)


def _search(queries: Broadcast, k: int, tree_rows: int, leaf_rows: int):
    """The ``k`` best documents of each task for every query."""
    def search(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vectors, weights, n_docs, n_all = queries.value
        best: list[list[tuple[int, int]]] = [[] for _ in vectors]
        for tree in _trees(batches, weights, n_docs, n_all, tree_rows, leaf_rows):
            for i, (terms, counts) in enumerate(vectors):
                best[i] = tree.search(terms, counts, best[i], k)
        hits = [(i, doc_id, -score) for i, found in enumerate(best) for score, doc_id in found]
        columns = list(zip(*hits)) or [[]] * 3
        yield pa.RecordBatch.from_arrays(
            [pa.array(c, t) for c, t in zip(columns, (pa.int32(), pa.int64(), pa.int64()))],
            ["query", "doc_id", "score"])

    return search


def _search_block(documents: DataFrame, block: list[tuple[str | None, bytes]], k: int, tree_rows: int,
                  leaf_rows: int) -> DataFrame:
    spark = documents.sparkSession
    by_id: dict[str | None, Counter] = {}
    for item_id, text in sorted(block, key=lambda r: (r[0] is not None, r[0] or "", r[1])):
        by_id.setdefault(item_id, Counter()).update(words_of(text))
    # Term 0 stands for none, so that a lookup that finds nothing is false.
    vocabulary = {w: i for i, w in enumerate(sorted({w for c in by_id.values() for w in c}), 1)}
    found = materialize(documents.mapInArrow(_count_terms(spark.sparkContext.broadcast(vocabulary)), TERMS))
    n_docs, n_all = found.agg(F.count(F.lit(1)), F.coalesce(F.sum("n"), F.lit(0))).first()
    holders = np.zeros(len(vocabulary) + 1, np.int64)
    for term, n in found.select(F.explode("terms").alias("term")).groupBy("term").count().toLocalIterator():
        holders[term] = n
    weights = np.array([math.floor(1000 * math.log((2 * n_docs + 2) / (2 * n + 1))) for n in holders.tolist()], np.int64)
    vectors = [(np.array([vocabulary[w] for w in c], np.int64), np.array(list(c.values()), np.int64))
               for c in by_id.values()]
    queries = spark.sparkContext.broadcast((vectors, weights, n_docs, n_all))
    search = _search(queries, k, tree_rows, leaf_rows)
    hits = found.where((F.size("terms") > 0) & F.col("doc_id").isNotNull()).select("doc_id", "n", "terms", "counts").mapInArrow(search, HITS)
    names = spark.createDataFrame([(i, item_id) for i, item_id in enumerate(by_id)], "query int, item_id string")
    return hits.join(F.broadcast(names), "query").select("item_id", "doc_id", "score")


def best_documents(documents: DataFrame, queries: DataFrame, k: int = 10, tree_rows: int = 2048,
                   leaf_rows: int = 16) -> DataFrame:
    """``item_id, rank, doc_id, score``: the ``k`` best documents for each query.

    ``documents`` has ``doc_id`` and ``text``, ``queries`` has ``item_id`` and ``text``;
    other columns are left alone. Terms are runs of ASCII letters and digits and of all
    characters beyond ASCII, with A-Z lower-cased. Documents that share no term of
    weight with a query are not listed, so there may be fewer than ``k``. Equal scores
    are ordered by ``doc_id``. A tree holds ``tree_rows`` documents, each of its leaves
    at most ``leaf_rows``; neither changes the result.

    Null and empty texts have no terms: such documents do not count, such queries find
    nothing. Rows of ``queries`` with the same id, or without one, are one query with
    the terms of all its different texts; the terms of one query must fit in memory.
    Repeated rows of ``documents`` are documents of their own; those without an id count
    in the weights but are not listed.
    """
    texts = documents.select(F.col("doc_id").cast("bigint"), F.col("text").cast("binary"))
    items = queries.select(F.col("item_id").cast("string"), F.col("text").cast("binary")).where("text is not null").distinct()
    blocks = 1 + (items.agg(F.sum(F.octet_length("text"))).first()[0] or 0) // QUERY_BYTES
    hits = None
    for block in range(blocks):
        rows = items.where(F.pmod(F.xxhash64("item_id"), F.lit(blocks)) == block).toLocalIterator()
        part = _search_block(texts, [(r[0], bytes(r[1])) for r in rows], k, tree_rows, leaf_rows)
        hits = hits.unionByName(part) if hits else part
    order = [F.col("score").desc(), F.col("doc_id").asc()]
    # Every task sends its best; a first round over parts of them keeps the last one small.
    parts = top_k_per_group(hits.withColumn("part", F.pmod(F.xxhash64("doc_id"), F.lit(64))), ["item_id", "part"], order, k)
    return top_k_per_group(parts.drop("part", "rank"), ["item_id"], order, k).select("item_id", "rank", "doc_id", "score")
