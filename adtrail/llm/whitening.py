"""Whitening vectors: centred, turned to their principal components and scaled to variance one.

The components come from an incremental eigendecomposition.  Each task keeps the mean and the
spectrum (eigenvalues and eigenvectors) of the vectors it has seen.  A batch is first reduced to at
most as many centred vectors as there are dimensions (its R factor), and each of these, like the
step between the means, is a rank-one update: the new eigenvalues are the roots of the secular
equation, solved side by side, after equal eigenvalues and directions that the update does not
touch are set aside (deflation).  Spectra of tasks are combined by the same updates, a few at a
time.  At last the components are refined over all vectors by Rayleigh-Ritz steps until the
whitened vectors' covariance, measured on the data, is the identity.

Vectors that are null or hold null or non-finite entries take no part, nor do those whose dimension
is not the commonest.  Repeated rows count as often as they occur.  A component without variance
has no whitened value and is left out, so equal vectors, or a single one, give no rows.  An empty
table gives an empty result.
"""

from __future__ import annotations

import pickle
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from adtrail.llm.common import stored

COMPONENTS = 32
EPSILON = np.finfo(np.float64).eps
HALVINGS = 60  # of the interval that holds a root
AT_ONCE = 32  # parts that one task combines
TOLERANCE = 1e-9  # of the measured covariance
MOST_STEPS = 5
# A component with a smaller share of the variance is rounding, not signal.
LEAST_SHARE = 1e-13


def finite(vector: Column) -> Column:
    """True when ``vector`` has entries and all are numbers."""
    return F.coalesce((F.size(vector) > 0) & F.forall(
        vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))), F.lit(False))


def secular_update(values: np.ndarray, weights: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Eigenvalues and eigenvectors of ``diag(values) + weights weights'``, for distinct rising
    values and weights that are not zero.

    The roots lie between the values, the last one above.  Each is kept as its distance from the
    nearer value, so that close ones stay apart.
    """
    gaps = np.diff(values, append=values[-1] + weights @ weights)
    squares = (weights**2)[:, None]
    places = np.arange(len(values))

    def rises(base: np.ndarray, step: np.ndarray) -> np.ndarray:
        return 1 + (squares / ((values[:, None] - values[base]) - step)).sum(axis=0)

    # The function rises from one value to the next, so its sign halfway tells the nearer one.
    upper = (rises(places, gaps / 2) < 0) & (places < len(values) - 1)
    base = places + upper
    low, high = np.where(upper, -gaps / 2, 0), np.where(upper, 0, gaps / np.where(places < len(values) - 1, 2, 1))
    for _ in range(HALVINGS):
        middle = (low + high) / 2
        below = rises(base, middle) < 0
        low, high = np.where(below, middle, low), np.where(below, high, middle)
    step = (low + high) / 2
    apart = (values[:, None] - values[base]) - step  # value less root
    # The weights whose exact roots these are; they make the vectors orthogonal.
    others = values[None, :] - values[:, None]
    np.fill_diagonal(others, 1)
    fitted = np.sign(weights) * np.sqrt(np.abs(np.prod(-apart / others, axis=1)))
    vectors = fitted[:, None] / apart
    return values[base] + step, vectors / np.linalg.norm(vectors, axis=0)


@dataclass
class Spectrum:
    """The number of vectors, their sum, and the spectrum of their scatter around their mean."""

    n: int
    total: np.ndarray
    values: np.ndarray
    vectors: np.ndarray

    @classmethod
    def empty(cls, dimension: int) -> Spectrum:
        return cls(0, np.zeros(dimension), np.zeros(dimension), np.eye(dimension))

    def add_scatter(self, vector: np.ndarray) -> None:
        """A rank-one update: the scatter grows by ``vector vector'``."""
        weights = self.vectors.T @ vector
        size = np.linalg.norm(weights)
        least = 8 * EPSILON * (self.values[-1] + size**2)
        if size**2 <= least / 8:
            return
        # Among equal eigenvalues any turn of the vectors will do: one of them takes all the weight.
        for i in np.flatnonzero(np.diff(self.values) <= least):
            both = np.hypot(weights[i], weights[i + 1])
            if both:
                c, s = weights[i + 1] / both, weights[i] / both
                self.vectors[:, [i, i + 1]] = self.vectors[:, [i, i + 1]] @ np.array([[c, s], [-s, c]])
                weights[i], weights[i + 1] = 0, both
        touched = np.abs(weights) * size > least
        if touched.any():
            self.values[touched], turn = secular_update(self.values[touched], weights[touched])
            self.vectors[:, touched] = self.vectors[:, touched] @ turn
        order = np.argsort(self.values, kind="stable")
        self.values, self.vectors = self.values[order], self.vectors[:, order]

    def add(self, n: int, total: np.ndarray, scatter: np.ndarray) -> None:
        """Take in ``n`` more vectors; the rows of ``scatter`` make up their scatter."""
        if not n:
            return
        for row in scatter:
            self.add_scatter(row)
        if self.n:
            step = total / n - self.total / self.n
            self.add_scatter(step * np.sqrt(self.n * n / (self.n + n)))
        self.n, self.total = self.n + n, self.total + total

    def add_rows(self, rows: np.ndarray) -> None:
        self.add(len(rows), rows.sum(axis=0), np.linalg.qr(rows - rows.mean(axis=0), mode="r"))

    def merge(self, other: Spectrum) -> None:
        self.add(other.n, other.total, (other.vectors * np.sqrt(np.maximum(other.values, 0))).T)


def combined(rows: DataFrame, gather: Callable, merge: Callable):
    """What ``gather`` makes of each task's vectors, put together by ``merge``, a few at a time;
    None without rows.  One result of a task, or of a merge, is all that is held at once."""

    def of_task(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        found = gather(np.stack(b["vector"]) for b in batches if len(b))
        if found is not None:
            yield pd.DataFrame({"found": [pickle.dumps(found)]})

    def of_group(key: tuple, parts: pd.DataFrame) -> pd.DataFrame:
        found = pickle.loads(parts["found"].iat[0])
        for part in parts["found"].iloc[1:]:
            found = merge(found, pickle.loads(part))
        return pd.DataFrame({"part": [key[0]], "found": [pickle.dumps(found)]})

    parts = stored(rows.select("vector").mapInPandas(of_task, "found binary")
                   .withColumn("part", F.spark_partition_id().cast("long")), "vector-parts")
    last = parts.agg(F.max("part")).first()[0]
    if last is None:
        return None
    while True:
        last //= AT_ONCE
        parts = parts.groupBy(F.floor(F.col("part") / AT_ONCE).alias("part")).applyInPandas(
            of_group, "part long, found binary")
        if not last:
            return pickle.loads(parts.first()["found"])


@dataclass
class Whitening:
    """The fitted components, largest variance first, as columns.

    ``total`` is the sum of the ``n`` vectors: exact for whole numbers up to 2**53.
    """

    n: int
    total: np.ndarray
    components: np.ndarray
    variances: np.ndarray
    explained: np.ndarray
    identity_error: float


def fit(vectors: DataFrame, vector: str = "vector", components: int = COMPONENTS) -> Whitening | None:
    """Fit on all usable vectors; None if there are none."""
    usable = vectors.select(F.col(vector).cast("array<double>").alias("vector")).filter(finite(F.col("vector")))
    sizes = usable.groupBy(F.size("vector").alias("size")).count().orderBy(F.desc("count"), "size").first()
    if sizes is None:
        return None
    dimension = sizes["size"]
    usable = usable.filter(F.size("vector") == dimension)

    def spectrum(batches: Iterator[np.ndarray]) -> Spectrum | None:
        found = Spectrum.empty(dimension)
        for rows in batches:
            found.add_rows(rows)
        return found if found.n else None

    def merged(one: Spectrum, other: Spectrum) -> Spectrum:
        one.merge(other)
        return one

    found = combined(usable, spectrum, merged)
    mean, basis = found.total / found.n, found.vectors[:, ::-1]

    def projected(batches: Iterator[np.ndarray]) -> np.ndarray | None:
        scatter = None
        for rows in batches:
            turned = (rows - mean) @ basis
            scatter = turned.T @ turned + (0 if scatter is None else scatter)
        return scatter

    error = np.inf
    for _ in range(MOST_STEPS):
        covariance = combined(usable, projected, np.add) / found.n
        variances = np.diag(covariance).copy()
        kept = np.flatnonzero(variances > LEAST_SHARE * max(variances.sum(), 1e-300))[:components]
        scale = np.sqrt(variances[kept])
        off = np.abs(covariance[np.ix_(kept, kept)] / np.outer(scale, scale) - np.eye(len(kept)))
        if np.isfinite(error) and off.max(initial=0) <= TOLERANCE:
            error = off.max(initial=0)
            break
        error = off.max(initial=0)
        # The best components within the span of these; rounding keeps them orthogonal.
        _, turn = np.linalg.eigh(covariance)
        basis = np.linalg.qr(basis @ turn[:, ::-1])[0]
    return Whitening(found.n, found.total, basis[:, kept], variances[kept],
                     variances[kept] / max(variances.sum(), 1e-300), float(error))


def whiten(vectors: DataFrame, model: Whitening | None, vector: str = "vector",
           keep: tuple = ("vec_id",)) -> DataFrame:
    """The ``keep`` columns of each usable vector, once for each component: ``component`` (from 1),
    ``whitened``, its share ``explained`` of the variance, and the fit's ``identity_error``."""
    rows = vectors.select(*keep, F.col(vector).cast("array<double>").alias("whitened"))
    if model is None or not len(model.variances):
        return rows.filter("false").select(
            *keep, F.lit(1).alias("component"), F.lit(0.0).alias("whitened"),
            F.lit(0.0).alias("explained"), F.lit(0.0).alias("identity_error"))
    mean, turn = model.total / model.n, model.components / np.sqrt(model.variances)

    @F.pandas_udf("array<double>")
    def turned(batch: pd.Series) -> pd.Series:
        return pd.Series(list((np.stack(batch) - mean) @ turn)) if len(batch) else batch

    explained = F.array(*[F.lit(float(e)) for e in model.explained])
    usable = finite(F.col("whitened")) & (F.size("whitened") == len(mean))
    return (rows.filter(usable)
            .select(*keep, F.posexplode(turned("whitened")).alias("place", "whitened"))
            .select(*keep, (F.col("place") + 1).alias("component"), "whitened",
                    F.get(explained, F.col("place")).alias("explained"),
                    F.lit(model.identity_error).alias("identity_error")))
