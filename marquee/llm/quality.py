"""Document quality by regularised quadratic discriminant analysis.

A text becomes a few transformed statistics.  Each class has their mean and a covariance
shrunk towards its diagonal; the score compares the two normal log densities, each a
Mahalanobis distance through the covariance's Cholesky factor, which is computed once.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from operator import eq

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.session import Stages

STATISTICS = ("words", "word_length", "marks", "capitals", "bars", "distinct", "repeated")
# Shares are taken as if each text had so many more plain characters and words: short texts then vary less.
PLAIN_CHARACTERS, PLAIN_WORDS = 100, 20
SHRINKAGE = 0.1
# Keeps covariances invertible where a statistic is constant within a class.
LEAST_VARIANCE = 1e-4
ACCEPTED = 0.3

# Byte classes: 1 mark, 2 capital, 3 bar, 0 any other.  Full stops, commas and apostrophes are no marks.
BYTE_CLASS = np.zeros(256, np.uint8)
BYTE_CLASS[[b for b in range(33, 127) if not chr(b).isalnum() and chr(b) not in ".,'"]] = 1
BYTE_CLASS[ord("A"):ord("Z") + 1] = 2
BYTE_CLASS[ord("|")] = 3


def statistics(text: str | None) -> tuple[float, ...]:
    """Values of ``STATISTICS`` for a whole text: logarithms of sizes and square roots of shares."""
    raw = (text or "").encode()
    words = raw.split()
    kinds = np.bincount(BYTE_CLASS[np.frombuffer(raw, np.uint8)], minlength=4)[1:] / (len(raw) + PLAIN_CHARACTERS)
    # Longer texts repeat more words: the number of distinct ones is compared on a logarithmic scale.
    distinct = np.log(len(set(words)) + PLAIN_WORDS) / np.log(len(words) + PLAIN_WORDS)
    repeated = sum(map(eq, words, words[1:])) / (len(words) + PLAIN_WORDS)
    word_length = (len(raw) + 6 * PLAIN_WORDS) / (len(words) + PLAIN_WORDS)
    return np.log1p(len(words)), np.log(word_length), *np.sqrt(kinds), distinct, np.sqrt(repeated)


@dataclass(frozen=True)
class Discriminant:
    """Class means, inverse Cholesky factors of the covariances, and log prior minus half the log determinant."""
    means: np.ndarray
    factors: np.ndarray
    offsets: np.ndarray

    def score(self, values: np.ndarray) -> np.ndarray:
        """Probability of class 1 for each row of statistics."""
        if not len(self.means):
            return np.full(len(values), self.offsets[0])
        away = np.einsum("cij,ncj->nci", self.factors, values[:, None, :] - self.means)
        density = self.offsets - 0.5 * (away**2).sum(axis=2)
        return 1 / (1 + np.exp(np.clip(density[:, 0] - density[:, 1], -700, 700)))


def _moments(values: str, label: Column) -> list[Column]:
    size = range(len(STATISTICS))
    x = [F.col(values)[i] for i in size]
    return [F.count("*").alias("n"), F.array(*[F.avg(v) for v in x]).alias("mean"),
            F.array(*[F.covar_pop(x[i], x[j]) for i in size for j in size if j <= i]).alias("covariance")]


def fit(examples: DataFrame, shrinkage: float = SHRINKAGE) -> Discriminant:
    """Fit on all rows of ``examples`` (``label`` 0 or 1, ``statistics``); Spark sums the moments.

    Without examples of both classes every text scores the share of class 1, or 0.5 if
    there are no examples at all.
    """
    rows = {r.label: r for r in examples.groupBy("label").agg(*_moments("statistics", F.col("label"))).collect()}
    if set(rows) != {0, 1}:
        return Discriminant(np.empty((0, 0)), np.empty(0), np.array([float(1 in rows) if rows else 0.5]))
    total, size = rows[0].n + rows[1].n, len(STATISTICS)
    factors, offsets = [], []
    for row in (rows[0], rows[1]):
        covariance = np.zeros((size, size))
        covariance[np.tril_indices(size)] = row.covariance
        covariance += np.tril(covariance, -1).T
        diagonal = np.diag(np.diag(covariance) + LEAST_VARIANCE)
        root = np.linalg.cholesky((1 - shrinkage) * covariance + shrinkage * diagonal + LEAST_VARIANCE * np.eye(size))
        factors.append(np.linalg.inv(root))
        offsets.append(np.log(row.n / total) - np.log(np.diag(root)).sum())
    return Discriminant(np.array([rows[0].mean, rows[1].mean]), np.array(factors), np.array(offsets))


def _measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        values = [list(map(float, statistics(t.as_py()))) for t in batch.column("text")]
        yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(values, pa.list_(pa.float64()))],
                                         names=["doc_id", "statistics"])


def _score(model: Discriminant):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = np.array(batch.column("statistics").to_pylist()).reshape(-1, len(STATISTICS))
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(model.score(values))],
                                             names=["doc_id", "score"])
    return run


def _keep(model: Discriminant):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = np.array([statistics(t.as_py()) for t in batch.column("text")]).reshape(-1, len(STATISTICS))
            yield batch.filter(pa.array(model.score(values) >= ACCEPTED))
    return run


def held_out() -> Column:
    """A fixed fifth of the ids, never learned from."""
    return F.crc32(F.col("doc_id").cast("string")) % 5 == 0


def measured(documents: DataFrame) -> DataFrame:
    """``doc_id`` and ``statistics`` of every document; a null text counts as empty."""
    return documents.select("doc_id", "text").mapInArrow(
        _measure, f"doc_id {documents.schema['doc_id'].dataType.simpleString()}, statistics array<double>")


def learn(statistics_of: DataFrame, labels: DataFrame) -> Discriminant:
    """Fit on every labelled document that isn't held out; labels other than 0 and 1 are left out."""
    known = labels.where(F.col("quality").isin(0, 1) & ~held_out()).select("doc_id", F.col("quality").alias("label"))
    return fit(statistics_of.join(known, "doc_id").select("label", "statistics"))


def score_documents(documents: DataFrame, labels: DataFrame, stages: Stages) -> DataFrame:
    """Each document's ``doc_id`` and ``score`` from 0 to 1, higher for better texts.

    Reads ``doc_id, text`` and, of ``labels``, ``doc_id, quality``.  Repeated rows are each
    scored.  Null and empty texts score like any other, by their statistics.
    """
    values = stages.save(measured(documents))
    return values.mapInArrow(_score(learn(values, labels)),
                             f"doc_id {documents.schema['doc_id'].dataType.simpleString()}, score double")


def keep_accepted(documents: DataFrame, labels: DataFrame) -> DataFrame:
    """The documents whose quality score reaches the accepted one, with their columns as they are."""
    return documents.mapInArrow(_keep(learn(measured(documents), labels)), documents.schema)


def document_quality(spark: SparkSession, source_dir: str) -> DataFrame:
    """Quality score of every document and whether it is accepted."""
    documents = spark.read.parquet(f"{source_dir}/documents.parquet")
    labels = spark.read.parquet(f"{source_dir}/labels.parquet")
    scores = score_documents(documents, labels, Stages(spark, "quality"))
    return scores.select("doc_id", held_out().alias("held_out"), "score",
                         (F.col("score") >= ACCEPTED).cast("int").alias("predicted"))
