"""Whitening of embeddings along their leading principal components.

The covariance is never formed: every step needs only its product with a few vectors,
which Spark sums over packed blocks of the distinct embeddings.  The Jacobi-Davidson
method finds the leading eigenvectors from such products.  A small search space gives
Ritz pairs; each pair's error is estimated by solving its correction equation, projected
off what is known, with a few steps of MINRES, and the estimates widen the space.  Pairs
whose residual has reached double precision are locked.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.llm.vector_search import usable
from marquee.session import Stages

COMPONENTS = 4
SCALE = 256
# Residuals count as zero below this many units of rounding of the largest eigenvalue.
ROUNDING_UNITS = 64
# The search space holds between these multiples of the number of components.
LEAST_SPACE, MOST_SPACE = 4, 16
INNER_STEPS = 2
MAX_ROUNDS = 300

Product = Callable[[np.ndarray], np.ndarray]


def _unit(rows: np.ndarray, known: np.ndarray) -> np.ndarray:
    """An orthonormal basis of what the columns of ``rows`` add to the orthonormal ``known``."""
    for _ in range(2):
        rows = rows - known @ (known.T @ rows)
        lengths = np.linalg.norm(rows, axis=0)
        rows = rows[:, lengths > 0] / lengths[lengths > 0]
    left, sizes, _ = np.linalg.svd(rows, full_matrices=False)
    basis = left[:, sizes > 1e-8]
    return np.linalg.qr(basis - known @ (known.T @ basis))[0]


def minres(apply: Product, wanted: np.ndarray, steps: int) -> np.ndarray:
    """Approximate solutions of ``apply(x) = wanted``, one system for each column.

    All systems take their steps together, so that one product serves them all.
    """
    size = np.linalg.norm(wanted, axis=0)
    keep = lambda length: np.where(length > 0, length, 1)
    solution, direction, direction_before, basis_before = (np.zeros_like(wanted) for _ in range(4))
    basis, left = wanted / keep(size), size
    coupling, cosine, sine, sine_before = (np.zeros_like(size) for _ in range(4))
    cosine, cosine_before = cosine + 1, np.ones_like(size)
    for _ in range(steps):
        following = apply(basis) - coupling * basis_before
        along = (basis * following).sum(axis=0)
        following = following - along * basis
        length = np.linalg.norm(following, axis=0)
        diagonal = cosine * along - cosine_before * sine * coupling
        pivot = keep(np.hypot(diagonal, length))
        above = sine * along + cosine_before * cosine * coupling
        direction, direction_before = (
            (basis - above * direction - sine_before * coupling * direction_before) / pivot, direction)
        cosine_before, sine_before, cosine, sine = cosine, sine, diagonal / pivot, length / pivot
        solution = solution + cosine * left * direction
        left = -sine * left
        basis_before, basis, coupling = basis, following / keep(length), length
    return solution


def leading_pairs(product: Product, size: int, wanted: int) -> tuple[np.ndarray, np.ndarray]:
    """The ``wanted`` largest eigenvalues of a symmetric matrix, falling, and their unit eigenvectors.

    ``product`` multiplies the matrix, which has ``size`` rows, with some columns.
    """
    wanted = min(wanted, size)
    space = _unit(np.random.default_rng(0).standard_normal((size, min(size, LEAST_SPACE * wanted))), np.zeros((size, 0)))
    image = product(space)
    locked, values = np.zeros((size, 0)), np.zeros(0)
    for _ in range(MAX_ROUNDS):
        inner = space.T @ image
        ritz, turn = np.linalg.eigh((inner + inner.T) / 2)
        ritz, turn = ritz[::-1], turn[:, ::-1]
        space, image = space @ turn, image @ turn
        open_pairs = wanted - len(values)
        residual = image[:, :open_pairs] - space[:, :open_pairs] * ritz[:open_pairs]
        residual -= locked @ (locked.T @ residual)
        largest = max(abs(values).max(initial=0), abs(ritz).max())
        small = np.linalg.norm(residual, axis=0) <= ROUNDING_UNITS * np.finfo(float).eps * largest
        whole = space.shape[1] + len(values) == size   # nothing is left to search
        done = open_pairs if whole else int(np.argmin(np.append(small, False)))
        locked, values = np.hstack([locked, space[:, :done]]), np.append(values, ritz[:done])
        if len(values) == wanted:
            order = np.argsort(-values, kind="stable")
            return values[order], locked[:, order]
        space, image, ritz, residual = space[:, done:], image[:, done:], ritz[done:], residual[:, done:]
        if space.shape[1] > MOST_SPACE * wanted:
            space, image = space[:, :LEAST_SPACE * wanted], image[:, :LEAST_SPACE * wanted]

        pairs, shifts = space[:, :open_pairs - done], ritz[:open_pairs - done]

        def off_known(columns: np.ndarray) -> np.ndarray:
            columns = columns - locked @ (locked.T @ columns)
            return columns - pairs * (pairs * columns).sum(axis=0)

        corrections = minres(lambda x: off_known(product(x) - shifts * x), -off_known(residual), INNER_STEPS)
        known = np.hstack([locked, space])
        more = _unit(off_known(corrections), known)
        if not more.shape[1]:   # an invariant space: look outside it
            more = _unit(np.random.default_rng(len(values) + 1).standard_normal((size, 1)), known)
        space, image = np.hstack([space, more]), np.hstack([image, product(more)])
    raise ArithmeticError(f"eigenvectors did not settle in {MAX_ROUNDS} rounds")


@dataclass(frozen=True)
class Whitening:
    """A fitted transform: ``components`` holds one unit eigenvector in each column."""
    rows: int
    sums: np.ndarray
    components: np.ndarray
    variances: np.ndarray
    total_variance: float
    identity_error: float


def _pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        if batch.num_rows:
            yield pa.RecordBatch.from_arrays([pa.array([batch.column("x").flatten().to_numpy().tobytes()])], names=["x"])


def _summed(blocks: DataFrame, size: int, part: Callable[[np.ndarray], np.ndarray], kind: str = "double") -> np.ndarray:
    """The sum of the flat array ``part(vectors)`` over all blocks, added up within tasks and then by Spark."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = None
        for batch in batches:
            for block in batch.column("x"):
                own = part(np.frombuffer(block.as_buffer(), np.int64).reshape(-1, size))
                total = own if total is None else total + own
        if total is not None:
            yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(total), dtype=np.int32)), pa.array(total)],
                                             names=["place", "value"])

    sums = blocks.mapInArrow(run, f"place int, value {kind}").groupBy("place").agg(F.sum("value").alias("value")).collect()
    return np.array([r.value for r in sorted(sums, key=lambda r: r.place)])


def fit(vectors: DataFrame, stages: Stages, components: int = COMPONENTS) -> Whitening | None:
    """Fit on each distinct vector of ``x``, an array of integers of one length; None without vectors.

    Components along which the vectors do not vary are left out.
    """
    blocks = stages.save(vectors.select("x").distinct().mapInArrow(_pack, "x binary"))
    first = vectors.select(F.size("x").alias("size")).first()
    if first is None or not first.size:
        return None
    size = first.size
    n, squares, *sums = map(int, _summed(
        blocks, size, lambda x: np.concatenate([[len(x), (x * x).sum()], x.sum(axis=0)]), "long"))
    total = (n * squares - sum(s * s for s in sums)) / n**2
    mean = np.array(sums) / n

    def covariance(columns: np.ndarray) -> np.ndarray:
        def part(x: np.ndarray) -> np.ndarray:
            centred = x - mean
            return (centred.T @ (centred @ columns)).ravel()
        return _summed(blocks, size, part).reshape(columns.shape) / n

    if total == 0:
        return Whitening(n, np.array(sums), np.zeros((size, 0)), np.zeros(0), 0.0, 0.0)
    values, found = leading_pairs(covariance, size, components)
    varied = values > values[0] * size * ROUNDING_UNITS * np.finfo(float).eps
    values, found = values[varied], found[:, varied]
    turned = found / np.sqrt(values)
    error = abs(turned.T @ covariance(turned) - np.eye(len(values))).max()
    return Whitening(n, np.array(sums), found, values, total, float(error))


def _apply(model: Whitening):
    turned = model.components / np.sqrt(model.variances)
    found = len(model.variances)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not batch.num_rows or not found:
                continue
            x = batch.column("x").flatten().to_numpy().reshape(batch.num_rows, -1)
            away = model.rows * x - model.sums
            if (away.astype(float)**2).sum(axis=1).max() >= 2**63:
                raise OverflowError("a squared deviation exceeds 64 bits")
            each = np.repeat(np.arange(batch.num_rows), found)
            yield pa.RecordBatch.from_arrays(
                [batch.column("vec_id").take(pa.array(each)), pa.array(np.tile(np.arange(1, found + 1, dtype=np.int32), batch.num_rows)),
                 pa.array((away * away).sum(axis=1)[each]), pa.array(((x - model.sums / model.rows) @ turned).ravel())],
                names=["vec_id", "component", "deviation", "whitened"])
    return run


def integers(vector: str, scale: int) -> Column:
    """Each entry ``c`` as the integer ``floor(scale * c)``."""
    return F.transform(vector, lambda c: F.floor(c.cast("double") * F.lit(float(scale))).cast("long"))


def whiten(vectors: DataFrame, stages: Stages, components: int = COMPONENTS, scale: int = SCALE) -> DataFrame:
    """Whitened coordinates of every vector along the leading components, one row for each.

    Reads ``vec_id`` and ``embedding``; other columns are ignored.  Entries count as
    ``floor(scale * c)``.  Vectors that are null or hold a null or non-finite entry take no
    part.  A vector shorter than the longest is filled up with zeros.  Repeated vectors
    count once in the fit, and each of their rows is returned.  There are fewer components
    than asked for where the vectors vary in fewer directions, and no rows where they don't
    vary at all.  Returns ``vec_id, component`` (from 1, by falling variance), ``n`` (vectors
    in the fit), ``deviation`` (squared distance from the mean, times ``n`` squared, exact),
    ``whitened``, ``explained`` (the component's share of all variance) and
    ``identity_error`` (how far the fitted vectors' whitened covariance is from the identity).
    """
    whole = stages.save(vectors.where(usable("embedding")).select("vec_id", integers("embedding", scale).alias("x")))
    longest, shortest = whole.agg(F.max(F.size("x")), F.min(F.size("x"))).first()
    if longest != shortest:
        whole = whole.withColumn("x", F.concat("x", F.array_repeat(F.lit(0).cast("long"), F.lit(longest) - F.size("x"))))
    model = fit(whole, stages, components)
    kind = vectors.schema["vec_id"].dataType.simpleString()
    schema = f"vec_id {kind}, component int, deviation long, whitened double"
    if model is None or not len(model.variances):
        rows, n, error, shares = whole.sparkSession.createDataFrame([], schema), 0, 0.0, [0.0]
    else:
        rows, n, error = whole.mapInArrow(_apply(model), schema), model.rows, model.identity_error
        shares = [float(v / model.total_variance) for v in model.variances]
    return rows.select("vec_id", "component", F.lit(n).cast("long").alias("n"), "deviation", "whitened",
                       F.array(*map(F.lit, shares))[F.col("component") - 1].alias("explained"),
                       F.lit(error).alias("identity_error"))


def whitened_embeddings(spark: SparkSession, source_dir: str) -> DataFrame:
    """All embeddings along their four leading components, each scaled to unit variance."""
    return whiten(spark.read.parquet(f"{source_dir}/embeddings.parquet"), Stages(spark, "whitening"))
