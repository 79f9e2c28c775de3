"""Whitening of embeddings: uncorrelated components of unit variance.

The moments of all vectors are summed in tasks. What reaches the driver is one
covariance matrix, whose size depends on the length of a vector and not on their number.
Its components are found there (see ``spectral``) and broadcast to the tasks that
project the vectors.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.llm.spectral import ROUNDING, eigen_decomposition


@dataclass(frozen=True)
class Whitening:
    """What was learnt from ``n`` vectors: the sum of each entry, the components as
    columns, the variance along each, and the variance over all directions."""

    n: int
    sums: list[int]
    components: np.ndarray
    variances: np.ndarray
    total_variance: float

    @property
    def mean(self) -> np.ndarray:
        return np.array([s / self.n for s in self.sums])

    @property
    def projection(self) -> np.ndarray:
        return self.components / np.sqrt(self.variances)


def is_finite_vector(vector: Column) -> Column:
    """Whether a vector exists and all its entries are finite numbers."""
    return F.coalesce(F.forall(vector, lambda c: F.coalesce(F.abs(c) < float("inf"), F.lit(False))), F.lit(False))


def _sum_in_tasks(vectors: DataFrame, column: str, moments: Callable[[np.ndarray], np.ndarray], kind: str) -> list:
    """``moments`` of the rows' matrix, summed over all rows, as a flat list. ``kind``
    is the type of its entries. Each task sends one row per entry."""

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = None
        for batch in batches:
            if len(batch):
                part = moments(np.array(batch[column].tolist())).ravel()
                total = part if total is None else total + part
        if total is not None:
            yield pd.DataFrame({"place": np.arange(len(total)), "value": total})

    parts = vectors.select(column).mapInPandas(run, f"place long, value {kind}")
    return [r["value"] for r in parts.groupBy("place").agg(F.sum("value").alias("value")).orderBy("place").collect()]


def covariance(vectors: DataFrame, column: str, mean: np.ndarray, n: int) -> np.ndarray:
    """Covariance of all vectors around ``mean``, with divisor ``n``."""

    def products(rows: np.ndarray) -> np.ndarray:
        centred = rows - mean
        return centred.T @ centred

    return np.array(_sum_in_tasks(vectors, column, products, "double")).reshape(len(mean), len(mean)) / n


def fit_whitening(vectors: DataFrame, column: str, most: int = 32) -> Whitening | None:
    """The ``most`` components of greatest variance over all rows of ``vectors``, whose
    ``column`` holds arrays of whole numbers, all of one length.

    Directions without variance give no component, since nothing can be scaled to unit
    variance there. None without rows. Vectors of several lengths raise an error.
    """
    size = vectors.agg(F.count("*").alias("n"), F.min(F.size(column)).alias("low"), F.max(F.size(column)).alias("high")).first()
    if not size["n"]:
        return None
    if size["low"] != size["high"]:
        raise ValueError(f"vectors have from {size['low']} to {size['high']} entries; whitening needs one length")
    sums = _sum_in_tasks(vectors, column, lambda rows: rows.sum(axis=0), "long")
    found = covariance(vectors, column, np.array([s / size["n"] for s in sums]), size["n"])
    values, components = eigen_decomposition(found)
    usable = min(most, int((values > len(values) * ROUNDING * values.max(initial=0)).sum()))
    return Whitening(size["n"], sums, components[:, :usable], values[:usable], float(np.trace(found)))


def whiten(vectors: DataFrame, column: str, fitted: Whitening) -> DataFrame:
    """``vectors`` with a column ``whitened``: the place of each along the components,
    in standard deviations from the mean. Other columns stay."""
    known = vectors.sparkSession.sparkContext.broadcast((fitted.mean, fitted.projection))

    @F.pandas_udf("array<double>")
    def project(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        mean, projection = known.value
        for batch in batches:
            rows = np.array(batch.tolist()).reshape(len(batch), len(mean))
            yield pd.Series(list((rows - mean) @ projection))

    return vectors.withColumn("whitened", project(column))


def identity_error(whitened: DataFrame, fitted: Whitening) -> float:
    """How far the covariance of the whitened vectors is from the identity: the largest
    difference of an entry."""
    width = len(fitted.variances)
    if not width:
        return 0.0
    return float(np.abs(covariance(whitened, "whitened", np.zeros(width), fitted.n) - np.eye(width)).max())
