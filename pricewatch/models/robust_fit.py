"""Per-store linear regression of log price on rating, using Huber loss to limit the influence of misparsed prices.

Each iteration evaluates three candidate steps per store: a Newton step for fast convergence, an iteratively
reweighted least squares (IRLS) step that never increases the loss, and a longer IRLS step to cross plateaus.
Only a few aggregates per tracked store are collected to the driver.
"""

from typing import NamedTuple

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, coalesce, col, lit, log, posexplode, when

from pricewatch.errors import PricewatchError
from pricewatch.operators.star import filter_priced
from pricewatch.operators.trends import price_rating_points
from pricewatch.runtime.scratch import materialize

_MAX_ITERATIONS = 200
_GRADIENT_TOLERANCE = 1e-9
_LONG_STEP_FACTOR = 16


class _LineEvaluation(NamedTuple):
    """A line as (intercept, slope), with its mean loss, its gradient and the candidates for the next iteration."""

    line: np.ndarray
    loss: float
    gradient: np.ndarray
    next_lines: list[np.ndarray]


def robust_price_rating_fit(listings: DataFrame, delta: float = 1.0) -> DataFrame:
    """Fit the line that minimizes mean Huber loss per tracked store; null with fewer than two distinct ratings.

    The loss is quadratic for residuals of up to ``delta`` and linear beyond.
    """
    points = materialize(
        price_rating_points(filter_priced(listings)).select(
            "fornecedor",
            col("avaliacao").cast("double").alias("x"),
            log("price").alias("y"),
            "listings",
        )
    )
    store_stats = points.groupBy("fornecedor").agg(
        F.sum("listings").alias("points"),
        _weighted_mean(col("y")).alias("level"),
        (F.min("x") < F.max("x")).alias("varies"),
    )
    initial_lines = {
        row.fornecedor: [np.array([row.level, 0.0])]
        for row in store_stats.filter("varies").collect()
    }
    fits = _search(points, initial_lines, delta)
    fit = _lookup_by_store(
        {store: [*result.line, result.loss] for store, result in fits.items()}
    ).cast("array<double>")
    return store_stats.select(
        "fornecedor",
        "points",
        fit[1].alias("slope"),
        fit[0].alias("intercept"),
        fit[2].alias("mean_loss"),
    )


def _search(
    points: DataFrame, candidates: dict[str, list[np.ndarray]], delta: float
) -> dict[str, _LineEvaluation]:
    fits: dict[str, _LineEvaluation] = {}
    for _ in range(_MAX_ITERATIONS):
        if not candidates:
            return fits
        evaluations = _evaluate_lines(points, candidates, delta)
        candidates = {}
        for store, store_evaluations in evaluations.items():
            best = min(store_evaluations, key=lambda evaluation: evaluation.loss)
            improved = store not in fits or best.loss < fits[store].loss
            fits[store] = best
            if improved and np.abs(best.gradient).max() > _GRADIENT_TOLERANCE:
                candidates[store] = best.next_lines
    raise PricewatchError(
        f"The robust fit did not settle within {_MAX_ITERATIONS} passes"
    )


def _evaluate_lines(
    points: DataFrame, candidates: dict[str, list[np.ndarray]], delta: float
) -> dict[str, list[_LineEvaluation]]:
    x, line = col("x"), col("line")
    residual = col("y") - line[0] - line[1] * x
    is_inlier = F.abs(residual) <= delta
    loss = when(is_inlier, residual * residual / 2).otherwise(
        delta * (F.abs(residual) - delta / 2)
    )
    weight = when(is_inlier, 1.0).otherwise(delta / F.abs(residual))

    def compute_moments(factor: Column, count: int) -> Column:
        return array(*[_weighted_mean(factor * x**power) for power in range(count)])

    aggregates = (
        points.select(
            "*", posexplode(_lookup_by_store(candidates)).alias("place", "line")
        )
        .groupBy("fornecedor", "place")
        .agg(
            _weighted_mean(loss),
            compute_moments(-weight * residual, 2),
            compute_moments(is_inlier.cast("double"), 3),
            compute_moments(weight, 3),
        )
    )
    evaluations = {store: [] for store in candidates}
    for store, index, mean_loss, gradient, *hessians in sorted(aggregates.collect()):
        current_line = candidates[store][index]
        newton_step, irls_step = (
            np.linalg.lstsq([[a, b], [b, c]], gradient, rcond=None)[0]
            for a, b, c in hessians
        )
        next_lines = [
            current_line - step
            for step in (newton_step, irls_step, _LONG_STEP_FACTOR * irls_step)
        ]
        evaluations[store].append(
            _LineEvaluation(current_line, mean_loss, np.array(gradient), next_lines)
        )
    return evaluations


def _weighted_mean(value: Column) -> Column:
    return F.sum(col("listings") * value) / F.sum("listings")


def _lookup_by_store(values_by_store: dict[str, list]) -> Column:
    """Look up each row's store in ``values_by_store`` and return its entry as an array, or null if it is missing."""
    cases = [
        when(col("fornecedor") == store, lit(np.array(values).tolist()))
        for store, values in values_by_store.items()
    ]
    return coalesce(*cases, lit(None))
