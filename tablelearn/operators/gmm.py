"""Gaussian mixtures with full covariances, fitted by EM to many groups at once.

As with k-means, pyspark.ml fits one data set per call, so the EM rounds are passes over one shared copy
of the points (see `shared_points`) for all groups and fits together:

* start: k-means|| means (see `kmeans.seeded_fits`), equal weights, and the points' variance in each
  dimension as every component's covariance;
* a round takes each block of points at once. With the triangular (Cholesky) factor L of a covariance, the
  density of all points of the block follows from solving L z = x - mean, and the log-determinant from the
  diagonal of L. The weighted sums of x - mean and of its products, taken around the previous mean to
  avoid cancellation, give the next parameters.

A fit stops when its log-likelihood gains less than `tol` (the parameters of that round are kept); a
component whose responsibilities vanish is dropped. Reported covariances are unregularized, symmetrized
and clipped at zero eigenvalues against rounding; densities use a tiny ridge so that a component on a
single repeated point stays finite.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame

from tablelearn.operators import kmeans
from tablelearn.operators.shared_points import SharedPoints, iterate, update
from tablelearn.session import cut_lineage

MAX_ITER = 10  # EM rounds per fit
TOLERANCE = 0.01  # stop when the log-likelihood gains less than this
RIDGE = 1e-9  # relative ridge added to covariances inside the densities only

_LOG_2PI = math.log(2.0 * math.pi)

# A component's numbers are its weight, the points' mean variance, its mean and its covariance.


def _moments(points: np.ndarray, marks: np.ndarray, means: np.ndarray, k: int) -> np.ndarray:
    """Number of points, sums of their offsets from the first mean, and of the squares."""
    offset = points - means[0]
    return np.concatenate([[len(points)], offset.sum(axis=0), (offset**2).sum(axis=0)])[None]


def _start(means: np.ndarray, score: float, sums: np.ndarray, k: int) -> tuple[np.ndarray, None, bool]:
    n, width = sums[0, 0], means.shape[1]
    variance = np.maximum(sums[0, 1 + width :] / n - (sums[0, 1 : 1 + width] / n) ** 2, 0)
    same = [1 / len(means), variance.mean()], np.diag(variance).ravel()
    return np.array([np.concatenate([same[0], m, same[1]]) for m in means]), None, False


def _log_densities(points: np.ndarray, mixture: np.ndarray) -> np.ndarray:
    """Log of weight times density of every point under every component."""
    width = points.shape[1]
    out = np.empty((len(points), len(mixture)))
    for c, (weight, scale, *rest) in enumerate(mixture):
        cov = np.array(rest[width:]).reshape(width, width)
        ridge = RIDGE * max(scale, 1e-300) + 1e-300
        cov = (cov + cov.T) / 2
        try:
            factor = np.linalg.cholesky(cov + ridge * np.eye(width))
        except np.linalg.LinAlgError:  # rounding left an eigenvalue below zero
            values, vectors = np.linalg.eigh(cov)
            cov = (vectors * np.maximum(values, ridge)) @ vectors.T
            factor = np.linalg.cholesky(cov + max(ridge, RIDGE * values[-1]) * np.eye(width))
        z = np.linalg.solve(factor, (points - rest[:width]).T)
        out[:, c] = math.log(weight) - 0.5 * (width * _LOG_2PI + (z**2).sum(axis=0)) - np.log(np.diag(factor)).sum()
    return out


def _share_out(points: np.ndarray, marks: np.ndarray, mixture: np.ndarray, k: int) -> np.ndarray:
    """For each component: its share of the points, of the log-likelihood, and its sums of offsets from its
    mean and of their products."""
    density = _log_densities(points, mixture)
    top = density.max(axis=1, keepdims=True)
    total = top + np.log(np.exp(density - top).sum(axis=1, keepdims=True))
    share = np.exp(density - total)
    rows = []
    for c, own in enumerate(share.T):
        offset = points - mixture[c, 2 : 2 + points.shape[1]]
        weighted = offset * own[:, None]
        rows.append(np.concatenate([[own.sum(), own @ total[:, 0]], weighted.sum(axis=0), (weighted.T @ offset).ravel()]))
    return np.array(rows)


def _maximize(tol: float):
    def change(mixture: np.ndarray, score: float | None, sums: np.ndarray, k: int) -> tuple[np.ndarray, float, bool]:
        likelihood = sums[:, 1].sum()
        held = sums[:, 0] > 0
        mixture, sums = mixture[held], sums[held]
        width = math.isqrt(4 * (mixture.shape[1] - 2) + 1) // 2  # width + width**2 numbers
        shift = sums[:, 2 : 2 + width] / sums[:, :1]
        products = sums[:, 2 + width :] / sums[:, :1] - (shift[:, :, None] * shift[:, None, :]).reshape(len(shift), -1)
        new = np.column_stack([sums[:, 0] / sums[:, 0].sum(), mixture[:, 1], mixture[:, 2 : 2 + width] + shift, products])
        return new, likelihood, score is not None and abs(likelihood - score) <= tol

    return change


def _report(keys: list[str]):
    def run(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        columns = [*keys, "component", "weight", "mean", "cov"]
        for pdf in frames:
            out = []
            for *key, model in pdf[[*keys, "model"]].itertuples(index=False, name=None):
                mixture = np.array([np.asarray(m, float) for m in model])
                width = math.isqrt(4 * (mixture.shape[1] - 2) + 1) // 2
                order = sorted(range(len(mixture)), key=lambda c: mixture[c, 2 : 2 + width].tolist())
                for i, c in enumerate(order):
                    cov = mixture[c, 2 + width :].reshape(width, width)
                    cov = (cov + cov.T) / 2
                    values, vectors = np.linalg.eigh(cov)
                    if values.min() < 0:
                        cov = (vectors * np.maximum(values, 0)) @ vectors.T
                        cov = (cov + cov.T) / 2
                    weight = mixture[c, 0] / mixture[:, 0].sum()
                    out.append((*key, i, weight, mixture[c, 2 : 2 + width].tolist(), cov.tolist()))
            yield pd.DataFrame(out, columns=columns)

    return run


def fit_shared(
    points: SharedPoints, k, fit_cols: list[str], *, max_iter: int = MAX_ITER, tol: float = TOLERANCE, seed: int = 42
) -> DataFrame:
    """(group..., fit..., component, weight, mean, cov) with cov as an array of rows. `k` is as for
    `SharedPoints.new_fits`."""
    keys = [*points.group_cols, *fit_cols]
    fits, numbers = kmeans.seeded_fits(points, k, fit_cols, seed)
    fits = cut_lineage(update(fits, points.sums(fits, fit_cols, _moments, numbers), keys, _start))
    fits = iterate(points, fits, fit_cols, _share_out, _maximize(tol), max_iter, numbers * (points.width + 3))
    schema = "".join(f"`{c}` {fits.schema[c].dataType.simpleString()}, " for c in keys)
    return cut_lineage(fits.mapInPandas(_report(keys), schema + "component int, weight double, mean array<double>, cov array<array<double>>"))


def fit(points: DataFrame, group_cols: list[str], id_col: str, k, **settings) -> DataFrame:
    """(group..., component, weight, mean, cov) with cov as a d x d array of rows.

    `points` holds group keys, a unique `id_col` per group and `features`. `k` is an int or a
    DataFrame (group..., k). A group gets at most min(k, distinct points) components;
    components are numbered in ascending order of their means.
    """
    with SharedPoints(points, group_cols, id_col) as shared:
        return fit_shared(shared, k, [], **settings)
