"""Language-model scores from a lattice of subwords.

The model writes a text in one of the languages it has learnt, word by word, and
then ends it. A word comes either whole, from the words counted in the training
documents, or is spelled from the pieces of an existing subword vocabulary: a first
piece, then more, ending after any of them as likely as words of that length do. A word can usually be spelled in many ways, and its
probability is the sum over all of them, found with a forward recursion in log space
over its lattice of pieces. Or it repeats a word that the text has already used, as
likely as its share so far. The probability of a text is a true marginal: neither a
language, nor a segmentation, nor a source of a word is chosen.

The vocabulary file says which pieces exist but not how likely they are (its scores
are merge ranks), so each language weighs pieces by how often they occur in the
vocabulary's own segmentation of its distinct training words.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator, Sequence
from itertools import chain

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gazetteer.operators.ordered import materialize

#: Text is scored in chunks of about so many bytes, each with a dictionary of its
#: own distinct words.
CHUNK_BYTES = 16 << 20
#: Distinct words that a task holds before it hands on what it has counted.
HELD_WORDS = 400_000

#: Unless told otherwise, a language is modelled by itself if it has this share of the
#: training text; smaller ones are modelled together.
LANGUAGE_SHARE = 0.05
#: Chance that the next word repeats an earlier one of its text.
REPEATS = 0.1
#: Chance that a word new to a language comes from the words of all languages.
BORROWED = 0.15
#: Weight of a piece beside how often it was seen, so that any word can be spelled.
UNSEEN = 0.01
#: Bytes of a word from which on the chance that it ends no longer depends on its length.
LONGEST = 32

_START = "▁"


class Speller:
    """Log probabilities of spelling words in each of several languages, over all
    their segmentations."""

    def __init__(self, first: dict[bytes, Sequence[float]], later: dict[bytes, Sequence[float]],
                 ends: np.ndarray):
        """Weights (one per language) of the pieces that can begin a word, and of
        those that continue it. Row i of ``ends`` has the chances that a word ends
        where a piece has ended after i bytes; the last row holds for all beyond."""
        self.first, self.log_first = self._table(first)
        self.later, self.log_later = self._table(later)
        # Ends of pieces are present without a number, so that a search back from a place
        # in a word knows when no longer piece can end there.
        self.later = {piece[n:]: -1 for piece in later for n in range(len(piece))} | self.later
        self.longest_first = max(map(len, first))
        with np.errstate(divide="ignore"):
            self.stop, self.go_on = np.log(ends), np.log1p(-ends)

    @staticmethod
    def _table(weights: dict[bytes, Sequence[float]]) -> tuple[dict[bytes, int], np.ndarray]:
        """A number for each piece, and its log probabilities in the row of that number."""
        shares = np.log(np.array(list(weights.values()), dtype=float))
        return {piece: i for i, piece in enumerate(weights)}, shares - np.logaddexp.reduce(shares, axis=0)

    def log_probabilities(self, words: Sequence[bytes]) -> np.ndarray:
        """A row for each word. Words in order share the work for the beginnings they
        have in common: the lattice has one node for each different beginning."""
        first, later = self.first, self.later
        lengths, begun, last_nodes = [0], [first.get(b"", -1)], []
        sources, targets, pieces = [], [], []
        path, before = [0], b""  # The nodes along the present word.
        for word in words:
            shared, most = 0, min(len(word), len(before))
            while shared < most and word[shared] == before[shared]:
                shared += 1
            del path[shared + 1:]
            for end in range(shared + 1, len(word) + 1):
                node = len(lengths)
                path.append(node)
                lengths.append(end)
                begun.append(first.get(word[:end], -1) if end <= self.longest_first else -1)
                for start in range(end - 1, -1, -1):
                    piece = later.get(word[start:end])
                    if piece is None:
                        break
                    if piece >= 0:
                        sources.append(path[start])
                        targets.append(node)
                        pieces.append(piece)
            last_nodes.append(path[-1])
            before = word

        length, begun = np.array(lengths), np.array(begun)
        sources, targets, pieces = (np.array(c, dtype=np.int64) for c in (sources, targets, pieces))
        forward = np.where(begun[:, None] >= 0, self.log_first[begun], -np.inf)
        last = len(self.stop) - 1
        # Forward recursion over all words at once, one length after the other.
        order = np.argsort(length[targets], kind="stable")
        sources, targets, pieces = sources[order], targets[order], pieces[order]
        bounds = np.flatnonzero(np.diff(length[targets], prepend=-1, append=-1))
        for low, high in zip(bounds, bounds[1:]):
            source, target = sources[low:high], targets[low:high]
            p = forward[source] + self.go_on[np.minimum(length[source], last)] + self.log_later[pieces[low:high]]
            begin = np.flatnonzero(np.diff(target, prepend=-1))
            nodes = target[begin]
            forward[nodes] = np.logaddexp(forward[nodes], np.logaddexp.reduceat(p, begin, axis=0))
        return forward[last_nodes] + self.stop[np.minimum(length[last_nodes], last)]


def log_text(words: np.ndarray, log_new: np.ndarray, log_end: np.ndarray) -> np.ndarray:
    """Log probability, in each language, of a text's words and its end. ``words``
    are numbers that tell words apart, and ``log_new`` has a row for each, with its
    log probability in each language where the text does not repeat itself."""
    n = len(words)
    if not n:
        return log_end
    order = np.argsort(words, kind="stable")
    first = np.flatnonzero(np.diff(words[order], prepend=-1))
    earlier = np.empty(n)
    earlier[order] = np.arange(n) - np.repeat(first, np.diff(first, append=n))
    keep = math.log(1 - REPEATS)
    new = log_new + keep
    new[0] -= keep
    repeated = np.flatnonzero(earlier)
    again = np.log(earlier[repeated] * REPEATS / repeated)
    new[repeated] = np.logaddexp(new[repeated], again[:, None])
    return new.sum(axis=0) + keep + log_end


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Words of (text, language) rows with their numbers, and without any for texts
    without a language, which are not learnt from."""
    counts: dict[int | None, Counter] = {}

    def out():
        for language, own in counts.items():
            n = pa.array([0] * len(own) if language is None else list(own.values()), pa.int64())
            yield pa.RecordBatch.from_arrays(
                [pa.array(list(own), pa.binary()), pa.array([language] * len(own), pa.int32()), n],
                ["word", "language", "n"])

    for batch in batches:
        for text, language in zip(batch.column("text"), batch.column("language").to_pylist()):
            counts.setdefault(language, Counter()).update(text.as_py().lower().split())
        if sum(map(len, counts.values())) > HELD_WORDS:
            yield from out()
            counts.clear()
    yield from out()


def _chunk_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Distinct (chunk, word) of the documents in a task. A pair can repeat."""
    held: dict[int, set] = {}

    def out():
        for chunk, words in held.items():
            yield pa.RecordBatch.from_arrays(
                [pa.array([chunk] * len(words), pa.int64()), pa.array(list(words), pa.binary())], ["chunk", "word"])

    for batch in batches:
        for chunk, text in zip(batch.column("chunk").to_pylist(), batch.column("text")):
            held.setdefault(chunk, set()).update(text.as_py().lower().split())
        if sum(map(len, held.values())) > HELD_WORDS:
            yield from out()
            held.clear()
    yield from out()


def _matrix(column: pa.Array | pa.ChunkedArray, width: int) -> np.ndarray:
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    return np.asarray(column.flatten()).reshape(-1, width)


def _piece_bytes(pieces: sentencepiece.SentencePieceProcessor) -> list[bytes]:
    """What each piece of a vocabulary spells, without the mark of a word's start."""
    return [bytes([int(text[1:-1], 16)]) if pieces.is_byte(i) else text.removeprefix(_START).encode()
            for i, text in enumerate(map(pieces.id_to_piece, range(pieces.vocab_size())))]


def _piece_weights(words: DataFrame, languages: int, model: bytes) -> tuple[dict, dict, np.ndarray]:
    """Weights of first and later pieces in each language, and the chances that a
    word ends after so many bytes, as :class:`Speller` takes them."""
    # What is counted: first pieces, later pieces, and the lengths at which pieces and words end.
    kinds = 4

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pieces = sentencepiece.SentencePieceProcessor(model_proto=model)
        width = np.array(list(map(len, _piece_bytes(pieces))))
        seen = np.zeros((kinds, languages, max(len(width), LONGEST + 1)), dtype=np.int64)
        for batch in batches:
            texts = [w.decode("utf-8", "replace") for w in batch.column("word").to_pylist()]
            spelled = pieces.encode(texts, num_threads=1)
            sizes = np.fromiter(map(len, spelled), dtype=np.int64)
            ids = np.fromiter(chain.from_iterable(spelled), dtype=np.int64)
            own = np.repeat(_matrix(batch.column("counts"), languages) > 0, sizes, axis=0)
            begin = np.cumsum(sizes) - sizes
            reach = np.concatenate(([0], np.cumsum(width[ids])))
            length = np.minimum(reach[1:] - np.repeat(reach[begin], sizes), LONGEST)
            first, last = np.zeros((2, len(ids)), dtype=bool)
            first[begin[sizes > 0]] = last[(begin + sizes - 1)[sizes > 0]] = True
            for language, mine in enumerate(own.T):
                for kind, values in enumerate((ids[mine & first], ids[mine & ~first], length[mine], length[mine & last])):
                    seen[kind, language] += np.bincount(values, minlength=seen.shape[2])
        kind, language, value = np.nonzero(seen)
        yield pa.RecordBatch.from_arrays(
            [pa.array(c, pa.int64()) for c in (kind, language, value, seen[kind, language, value])],
            ["kind", "language", "value", "n"])

    pieces = sentencepiece.SentencePieceProcessor(model_proto=model)
    spells = _piece_bytes(pieces)
    seen = np.zeros((kinds, max(len(spells), LONGEST + 1), languages))
    # At most two rows per piece of the vocabulary and language, and two per length.
    found = (words.where(F.exists("counts", lambda n: n > 0)).select("word", "counts")
             .mapInArrow(count, "kind bigint, language bigint, value bigint, n bigint")
             .groupBy("kind", "language", "value").agg(F.sum("n").alias("n")).toArrow())
    kind, language, value, n = (found.column(c).to_numpy() for c in ("kind", "language", "value", "n"))
    seen[kind, value, language] = n
    first, later = {b"": np.full(languages, UNSEEN)}, {}
    for i, spelt in enumerate(spells):
        if pieces.is_control(i) or pieces.is_unknown(i) or pieces.is_unused(i):
            continue
        text = pieces.id_to_piece(i)
        if pieces.is_byte(i):
            later.setdefault(spelt, seen[1, i] + UNSEEN)
        elif _START not in text:
            later[spelt] = seen[1, i] + UNSEEN
        elif _START not in text[1:]:
            first[spelt] = seen[0, i] + UNSEEN
    ends = (seen[3, :LONGEST + 1] + 0.25) / (seen[2, :LONGEST + 1] + 0.5)
    ends[0] = 0  # No word is empty.
    return first, later, ends


def _language_number(texts: DataFrame, share: float) -> tuple[Column, int]:
    """Column with the number of a row's language, and how many there are. Other
    languages than the large ones are the last number."""
    sizes = materialize(texts.where("train").groupBy("language").agg(F.sum(F.octet_length("text") + 1).alias("size")))
    total = sizes.agg(F.sum("size")).first()[0] or 0
    large = [r["language"] for r in sizes.where(F.col("size") >= F.lit(share * total)).orderBy("language").collect()]
    number = F.coalesce(*[F.when(F.col("language").eqNullSafe(F.lit(v)), i) for i, v in enumerate(large)], F.lit(len(large)))
    return number.cast("int"), len(large) + (not large or sizes.count() > len(large))


def score_texts(documents: DataFrame, train: Column, vocabulary: str,
                language_share: float = LANGUAGE_SHARE) -> DataFrame:
    """Score every text, learning from the documents for which ``train`` holds.

    Needs ``doc_id``, ``text`` and ``lang``; ``vocabulary`` is the path of a
    SentencePiece model, read where this function is called. Tokens are the words of
    the text (A-Z lower-cased, ended by ASCII white space) and one end. Languages
    only group the training documents: the score of a text does not depend on its
    own ``lang``. Those below ``language_share`` of the training text share a model, so
    that their words are weighed together. Returns one row per input row:

    * ``doc_id``, ``n_tokens``, ``n_known`` (tokens seen in training) and
      ``train_tokens`` (tokens of all training documents);
    * ``base_score``: the log10 probability under add-half word counts, which give
      each unseen word the same weight, however many there are;
    * ``score``: the log10 probability of the text under the model.

    A null text counts as empty: it consists of its end. Repeated rows are scored
    alike. Without training documents all words are spelled.
    """
    with open(vocabulary, "rb") as file:
        model = file.read()
    texts = documents.select("doc_id", F.coalesce(F.col("text"), F.lit("")).cast("binary").alias("text"),
                             F.col("lang").cast("string").alias("language"), F.coalesce(train, F.lit(False)).alias("train"))
    number, languages = _language_number(texts, language_share)
    counted = texts.select("text", F.when(F.col("train"), number).alias("language"))
    words = materialize(
        counted.mapInArrow(_count_words, "word binary, language int, n bigint").groupBy("word")
        .agg(F.array(*[F.sum(F.when(F.col("language") == k, F.col("n")).otherwise(0)) for k in range(languages)]).alias("counts")))
    every = F.aggregate("counts", F.lit(0).cast("bigint"), lambda a, b: a + b)
    totals = words.agg(F.count_if(every > 0).alias("distinct"),
                       *[F.coalesce(F.sum(F.col("counts")[k]), F.lit(0)).alias(f"n{k}") for k in range(languages)],
                       *[F.count_if(F.col("counts")[k] == 1).alias(f"once{k}") for k in range(languages)]).first()
    of_language = {r["language"]: r["ends"] for r in counted.where("language is not null").groupBy("language")
                   .agg(F.count(F.lit(1)).alias("ends")).collect()}
    size = texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0

    ends = np.array([of_language.get(k, 0) for k in range(languages)])
    # One end more than seen, so that a text can always end.
    n = np.array([totals[f"n{k}"] for k in range(languages)]) + ends + 1
    tokens = int(n.sum()) - languages
    distinct = totals["distinct"] + (tokens > 0)
    # The chance that the next word is new, from the words seen once (Good-Turing).
    new = (np.array([totals[f"once{k}"] for k in range(languages)]) + 1) / (n + 1)
    log_end = np.log((1 - new) * (ends + 1) / n + new * BORROWED * (ends + 1).sum() / n.sum())
    log_spelled, log_language = np.log(new * (1 - BORROWED)), np.log(n / n.sum())
    speller_weights = documents.sparkSession.sparkContext.broadcast(_piece_weights(words, languages, model))

    def log10_base(counts):
        return np.log10((counts + 0.5) / (tokens + 0.5 * (distinct + 1)))

    def weigh(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        speller = Speller(*speller_weights.value)
        for batch in batches:
            if not len(batch):
                continue
            counts = _matrix(batch.column("counts"), languages)
            total = counts.sum(axis=1)
            whole = (1 - new) * counts / n + new * BORROWED * total[:, None] / n.sum()
            spelled = speller.log_probabilities(batch.column("word").to_pylist()) + log_spelled
            with np.errstate(divide="ignore"):
                p = np.logaddexp(np.log(whole), spelled).astype(np.float32)
            yield pa.RecordBatch.from_arrays(
                [batch.column("word"), pa.array(total), pa.FixedSizeListArray.from_arrays(pa.array(p.ravel()), languages)
                 .cast(pa.list_(pa.float32()))], ["word", "n", "p"])

    def score(left: pa.Table, right: pa.Table) -> pa.Table:
        index = {w: i for i, w in enumerate(right.column("word").to_pylist())}
        counts, log_new = right.column("n").to_numpy(), _matrix(right.column("p"), languages).astype(float)
        base, end = log10_base(counts), float(log10_base(int(ends.sum())))
        rows: list[list] = [[], [], [], []]
        for text in left.column("text"):
            own = np.fromiter(map(index.__getitem__, text.as_py().lower().split()), dtype=np.int64)
            p = log_text(own, log_new[own], log_end) + log_language
            for column, value in zip(rows, (
                    len(own) + 1, np.count_nonzero(counts[own]) + (tokens > 0), float(base[own].sum()) + end,
                    float(np.logaddexp.reduce(p)) / math.log(10))):
                column.append(value)
        return pa.Table.from_arrays(
            [left.column("doc_id"), *(pa.array(c, t) for c, t in zip(rows, (pa.int64(), pa.int64(), pa.float64(), pa.float64())))],
            ["doc_id", "n_tokens", "n_known", "base_score", "score"])

    chunks = 1 + size // CHUNK_BYTES
    dealt = texts.select(
        "doc_id", "text", F.pmod(F.xxhash64("doc_id", "text"), F.lit(chunks)).alias("chunk")).repartition("chunk")
    weighed = (dealt.mapInArrow(_chunk_words, "chunk bigint, word binary")
               .join(words.sortWithinPartitions("word").mapInArrow(weigh, "word binary, n bigint, p array<float>"), "word"))
    kind = documents.schema["doc_id"].dataType.simpleString()
    return (dealt.groupBy("chunk").cogroup(weighed.groupBy("chunk"))
            .applyInArrow(score, f"doc_id {kind}, n_tokens bigint, n_known bigint, base_score double, score double")
            .withColumn("train_tokens", F.lit(tokens).cast("bigint")))
