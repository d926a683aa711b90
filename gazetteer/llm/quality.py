"""Text quality from a kernel model over document statistics.

A few statistics of each text (shares of letters, signs and repeated words, line
lengths and the like) are mapped to random Fourier features, whose inner products
approximate a Gaussian kernel (Rahimi and Recht, "Random Features for Large-Scale
Kernel Machines", 2007). Ridge regression on these features needs only the sums of
the normal equations, which every partition adds up for its own rows. Isotonic
regression then turns the fitted scores into probabilities.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import islice
from operator import eq

import numpy as np
import pyarrow as pa
from pyspark.ml.regression import IsotonicRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gazetteer.operators.ordered import materialize

_UPPER = bytes(range(0x41, 0x5B))
_LOWER = bytes(range(0x61, 0x7B))
_DIGIT = bytes(range(0x30, 0x3A))
_SPACE = b" \t\n\v\f\r"
_COMMON = b".,"
_SIGNS = bytes(set(range(0x21, 0x7F)) - set(_UPPER + _LOWER + _DIGIT + _COMMON))

STATISTICS = ("log_bytes", "log_words", "word_bytes", "distinct_words", "repeated_in_a_row", "upper", "digits",
              "common_marks", "signs", "spaces", "line_words", "distinct_lines", "short_words")


def statistics(text: bytes) -> list[float]:
    """The values of ``STATISTICS`` for a text; all 0 for an empty one."""
    size = len(text)
    if not size:
        return [0.0] * len(STATISTICS)
    words = text.split()
    lines = text.split(b"\n")
    n = max(len(words), 1)

    def share(of: bytes) -> float:
        return (size - len(text.translate(None, of))) / size

    return [np.log1p(size), np.log1p(len(words)), min(size / n, 100.0), len(set(words)) / n,
            sum(map(eq, words, islice(words, 1, None))) / n, share(_UPPER), share(_DIGIT), share(_COMMON),
            share(_SIGNS), share(_SPACE), np.log1p(n / len(lines)), len(set(lines)) / len(lines),
            sum(len(w) < 4 for w in words) / n]


def text_statistics(text: Column) -> Column:
    @F.arrow_udf("array<double>")
    def measure(texts: pa.Array) -> pa.Array:
        return pa.array([statistics(t.as_py() or b"") for t in texts], pa.list_(pa.float64()))

    return measure(text.cast("binary"))


@dataclass
class QualityModel:
    """A fitted model; small, and independent of how many rows it was fitted on
    but for the steps of the calibration (at most one per calibration row)."""

    mean: np.ndarray
    scale: np.ndarray
    directions: np.ndarray
    phases: np.ndarray
    weights: np.ndarray
    steps: np.ndarray
    values: np.ndarray

    def features(self, rows: np.ndarray) -> np.ndarray:
        angles = ((rows - self.mean) / self.scale) @ self.directions + self.phases
        return np.hstack([np.cos(angles) * np.sqrt(2 / len(self.phases)), np.ones((len(rows), 1))])

    def raw(self, rows: np.ndarray) -> np.ndarray:
        return self.features(rows) @ self.weights

    def probability(self, rows: np.ndarray) -> np.ndarray:
        return np.clip(np.interp(self.raw(rows), self.steps, self.values), 0.0, 1.0)


def _matrix(column: pa.Array, width: int) -> np.ndarray:
    return np.asarray(column.flatten(), dtype=float).reshape(-1, width)


def fit_quality(labelled: DataFrame, features: int = 400, width: float = 2.5, ridge: float = 1e-4,
                tasks: int = 32, seed: int = 7) -> QualityModel:
    """Fit on rows of ``stats`` and ``label`` (0 or 1).

    A quarter of the rows, chosen by a hash of their statistics, is left out of
    the regression and calibrates it. ``tasks`` bounds how many partial sums of
    the normal equations reach the caller, whatever the number of rows; ``width``
    is that of the Gaussian kernel, in standard deviations of a statistic.

    Without rows of both labels every score is the share of label 1, or 0.5.
    """
    d = len(STATISTICS)
    rows = materialize(labelled.where("label is not null").select(
        "stats", F.col("label").cast("double").alias("label"),
        (F.pmod(F.xxhash64("stats", F.lit(seed)), F.lit(4)) == 0).alias("held")))
    moments = rows.agg(
        F.count(F.lit(1)).alias("n"), F.avg("label").alias("share"),
        *[F.avg(F.col("stats")[i]).alias(f"m{i}") for i in range(d)],
        *[F.stddev_pop(F.col("stats")[i]).alias(f"s{i}") for i in range(d)]).first()
    rng = np.random.default_rng(seed)
    model = QualityModel(
        mean=np.array([moments[f"m{i}"] or 0.0 for i in range(d)]),
        scale=np.array([moments[f"s{i}"] or 1.0 for i in range(d)]),
        directions=rng.normal(size=(d, features)) / width, phases=rng.uniform(0, 2 * np.pi, features),
        weights=np.zeros(features + 1), steps=np.array([0.0]),
        values=np.array([0.5 if moments["share"] is None else moments["share"]]))
    if moments["share"] in (None, 0.0, 1.0):
        return model

    def normal_equations(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((features + 1, features + 2))
        for batch in batches:
            z = model.features(_matrix(batch.column("stats"), d))
            total += z.T @ np.column_stack([z, np.asarray(batch.column("label"))])
        yield pa.RecordBatch.from_arrays([pa.array([total.tobytes()], pa.binary())], ["sums"])

    sums = sum(np.frombuffer(r["sums"]).reshape(features + 1, features + 2)
               for r in rows.where("not held").select("stats", "label").coalesce(tasks)
               .mapInArrow(normal_equations, "sums binary").toLocalIterator())
    penalty = ridge * max(moments["n"], 1) * np.eye(features + 1)
    penalty[-1, -1] = 1e-9
    model.weights = np.linalg.solve(sums[:, :-1] + penalty, sums[:, -1])

    @F.arrow_udf("double")
    def raw(stats: pa.Array) -> pa.Array:
        return pa.array(model.raw(_matrix(stats, d)))

    held = rows.where("held").select("label", raw("stats").alias("raw"))
    if held.select(F.count_distinct("label")).first()[0] < 2:
        held = rows.select("label", raw("stats").alias("raw"))
    isotonic = IsotonicRegression(featuresCol="raw", labelCol="label").fit(held)
    model.steps, model.values = isotonic.boundaries.toArray(), isotonic.predictions.toArray()
    return model


def with_quality(documents: DataFrame, labels: DataFrame, train: Column, max_rows: int = 400_000) -> DataFrame:
    """``documents`` with ``quality_score``, the probability that a text is good.

    ``labels`` has ``doc_id`` and ``quality`` (1 good, 0 bad). The model learns
    from the labelled documents for which ``train`` holds, a column over
    ``doc_id``. If they are more than about ``max_rows``, it learns from a part
    of them chosen by a hash of the id. Scores depend on the text alone; null
    counts as empty, and an empty text is scored like any other.
    """
    wanted = labels.where(train & F.col("quality").isNotNull()).select("doc_id", F.col("quality").alias("label"))
    part = min(1.0, max_rows / max(wanted.count(), 1))
    draw = F.shiftrightunsigned(F.xxhash64("doc_id"), 11) * F.lit(2.0 ** -53)
    measured = documents.select("doc_id", text_statistics(F.col("text")).alias("stats"))
    model = fit_quality(measured.join(wanted.where(draw < part), "doc_id"))

    @F.arrow_udf("double")
    def probability(texts: pa.Array) -> pa.Array:
        rows = np.array([statistics(t.as_py() or b"") for t in texts])
        return pa.array(model.probability(rows) if len(rows) else [], pa.float64())

    return documents.withColumn("quality_score", probability(F.col("text").cast("binary")))
