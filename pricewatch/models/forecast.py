"""Forecast each product's price in each store one week ahead.

Prices change in steps, with short promotions and occasional extraction errors in between. The last price is
therefore the best predictor unless it is such an outlier, and it becomes less reliable as the horizon grows.
The model predicts the last price, falling back to the recent median when the two differ by more than a
tolerance. Training backtests every earlier week to select the best parameters for each day of the horizon.
"""

import logging
from itertools import product

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    collect_list,
    datediff,
    first,
    floor,
    lit,
    reverse,
    rint,
    shiftright,
    size,
    sort_array,
    when,
)

from pricewatch.operators.history import SERIES_KEYS
from pricewatch.operators.star import filter_priced
from pricewatch.operators.trends import daily_price_trend
from pricewatch.runtime.scratch import materialize

log = logging.getLogger(__name__)

HORIZON_DAYS = 7

# Each entry is (median window size, maximum tolerated |ln(last / median)|).
PARAM_GRID = tuple(product((3, 5, 9, 15), (0.0, 0.1, 0.35)))


def forecast_last_week(listings: DataFrame, min_history: int = 7) -> DataFrame:
    """Hold out the last week of ``tracked_listings`` and forecast its daily mean prices from earlier data.

    Returns one row per held-out value of each series with at least ``min_history`` earlier values: the ``actual``
    value, the ``naive`` baseline (the last value before that week) and the ``forecast``. Logs both mean errors.
    """
    samples = _build_backtest_samples(
        materialize(daily_price_trend(filter_priced(listings), *SERIES_KEYS)),
        min_history,
    )
    best_param_indices = lit(_select_best_params(samples.filter(col("weeks_back") > 0)))
    forecast = col("guesses")[best_param_indices[col("days_ahead")]].alias("forecast")
    holdout = materialize(
        samples.filter(col("weeks_back") == 0).select(
            *SERIES_KEYS, "date", "actual", "naive", forecast
        )
    )
    errors = [avg(_abs_log_error(col(name))) for name in ("forecast", "naive")]
    count, model_error, naive_error = holdout.agg(F.count("*"), *errors).first()
    log.info(
        "Mean |ln(guess / actual)| on %d held-out values: forecast %s, naive %s",
        count,
        model_error,
        naive_error,
    )
    return holdout


def _build_backtest_samples(daily_prices: DataFrame, min_history: int) -> DataFrame:
    """Pair each daily price with one prediction per ``PARAM_GRID`` entry, made as of the start of its week."""
    days_back = datediff(daily_prices.agg(F.max("date")).scalar(), "date")
    history = col("past")
    # A series has one row per day regardless of how often it was observed, so window partitions stay small.
    lookback_window = (
        Window.partitionBy(*SERIES_KEYS)
        .orderBy("date")
        .rowsBetween(-max(min_history, *dict(PARAM_GRID)), -1)
    )
    with_history = (
        daily_prices.withColumns(
            {
                "weeks_back": floor(days_back / HORIZON_DAYS),
                "days_ahead": HORIZON_DAYS - 1 - days_back % HORIZON_DAYS,
            }
        )
        .withColumn("past", reverse(collect_list("price").over(lookback_window)))
        .withColumn(
            "past",
            first(history).over(
                Window.partitionBy(*SERIES_KEYS, "weeks_back").orderBy("date")
            ),
        )
        .filter(size(history) >= min_history)
    )
    medians = {
        f"median_{window_size}": _upper_median(F.slice(history, 1, window_size))
        for window_size in dict(PARAM_GRID)
    }
    predictions = [
        _predict_price(history[0], col(f"median_{window_size}"), tolerance)
        for window_size, tolerance in PARAM_GRID
    ]
    samples = with_history.withColumns(medians).withColumns(
        {"naive": history[0], "guesses": array(*predictions)}
    )
    return samples.withColumnRenamed("price", "actual")


def _select_best_params(samples: DataFrame) -> list[int]:
    """Return the ``PARAM_GRID`` index with the lowest error for each horizon day, or 0 for days without samples."""
    # Round errors to whole millionths before summing, so that row order cannot affect near ties.
    errors = [
        F.sum(rint(1e6 * _abs_log_error(col("guesses")[index])))
        for index in range(len(PARAM_GRID))
    ]
    totals = dict(samples.groupBy("days_ahead").agg(array(*errors)).collect())
    return [
        totals[day].index(min(totals[day])) if day in totals else 0
        for day in range(HORIZON_DAYS)
    ]


def _upper_median(values: Column) -> Column:
    """Return the upper median, since incorrectly extracted prices are usually too low."""
    return sort_array(values)[shiftright(size(values), 1)]


def _predict_price(last_price: Column, median: Column, tolerance: float) -> Column:
    return when(F.abs(F.log(last_price / median)) <= tolerance, last_price).otherwise(
        median
    )


def _abs_log_error(prediction: Column) -> Column:
    return F.abs(F.log(prediction / col("actual")))
