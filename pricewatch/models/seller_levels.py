"""Relative seller price levels, controlling for product mix.

The log median price of a product at a seller is modelled as ``a[product] + b[seller]`` and fitted by least squares
with the ridge penalty ``sum(b ** 2)``. At the minimum each ``a`` is the mean of its product's ``y - b``, which
leaves one linear system for ``b``. Its matrix would have an entry for every pair of sellers sharing a product, so it
is never built: the conjugate gradient method only needs matrix-vector products, each taking two joins and two
aggregations. The vectors are DataFrames too, so neither products nor sellers have to fit on one machine.
"""

from contextlib import ExitStack

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, exp, lit, log

from pricewatch.errors import PricewatchError
from pricewatch.operators.medians import median_prices
from pricewatch.operators.skew import repeated_lookup
from pricewatch.operators.star import filter_priced
from pricewatch.runtime.scratch import (
    materialize,
    make_rolling_materializer,
    scratch_scope,
)

_MAX_ITERATIONS = 1000


def seller_price_levels(listings: DataFrame, tolerance: float = 1e-8) -> DataFrame:
    """Return the number of ``products`` and the ``price_level``, ``exp(b)``, for each seller in the stored listings.

    A level of 1.05 means about 5% more expensive than a typical seller. The solver stops when no seller's ``b``
    would change by more than ``tolerance`` if it alone were refitted.
    """
    medians = median_prices(filter_priced(listings), "fk_product", "fk_seller")
    with scratch_scope() as materialize_result, ExitStack() as exit_stack:
        log_prices = materialize(
            medians.select("fk_product", "fk_seller", log("median_price").alias("y"))
        )
        sellers = _solve_price_levels(_System(log_prices, exit_stack), tolerance)
        return materialize_result(
            sellers.select("fk_seller", "products", exp("level").alias("price_level"))
        )


def _solve_price_levels(system: "_System", tolerance: float) -> DataFrame:
    """Solve the system and return its sellers with ``b`` in the ``level`` column."""
    sellers = system.sellers.withColumns(
        dict.fromkeys(["level", "direction", "direction_image"], lit(0.0))
    )
    residual = col("residual")
    matvec = col("image")
    preconditioned = residual / col("diagonal")

    # Chronopoulos and Gear (1989) variant of conjugate gradients, which materializes one table per iteration.
    step_size = 1.0
    previous_norm = float("inf")
    checkpoint = make_rolling_materializer()
    metrics = {
        "norm": F.sum(residual * preconditioned),
        "curvature": F.sum(matvec * preconditioned),
        "move": F.max(F.abs(preconditioned)),
    }
    for _ in range(_MAX_ITERATIONS):
        observation = Observation()
        metric_columns = [metric.alias(name) for name, metric in metrics.items()]
        sellers = checkpoint(
            system.with_image(sellers, preconditioned).observe(
                observation, *metric_columns
            )
        )
        norm, curvature, max_update = map(observation.get.get, metrics)
        if max_update is None or max_update <= tolerance:
            return sellers
        beta = norm / previous_norm
        step_size = norm / (curvature - beta * norm / step_size)
        previous_norm = norm
        direction = preconditioned + beta * col("direction")
        direction_matvec = matvec + beta * col("direction_image")
        sellers = sellers.withColumns(
            {
                "direction": direction,
                "direction_image": direction_matvec,
                "level": col("level") + step_size * direction,
                "residual": residual - step_size * direction_matvec,
            }
        )
    raise PricewatchError(
        f"The seller price levels did not settle within {_MAX_ITERATIONS} steps"
    )


class _System:
    """The linear system for ``b``. ``sellers`` holds the matrix ``diagonal`` and the right-hand side (``residual``)."""

    def __init__(self, log_prices: DataFrame, exit_stack: ExitStack) -> None:
        products = materialize(
            log_prices.groupBy("fk_product").agg(
                avg("y").alias("mean"), count("*").alias("sellers")
            )
        )
        self._by_product = exit_stack.enter_context(
            repeated_lookup(log_prices, products, ["fk_product"], row_id="fk_seller")
        )
        self.sellers = materialize(
            self._by_product(products)
            .groupBy("fk_seller")
            .agg(
                count("*").alias("products"),
                (1 + F.sum(1 - 1 / col("sellers"))).alias("diagonal"),
                F.sum(col("y") - col("mean")).alias("residual"),
            )
        )
        self._by_seller = exit_stack.enter_context(
            repeated_lookup(
                log_prices, self.sellers, ["fk_seller"], row_id="fk_product"
            )
        )

    def with_image(self, sellers: DataFrame, vector: Column) -> DataFrame:
        """Set ``image`` to the product of the system matrix and ``vector``."""
        entries = self._by_seller(sellers.select("fk_seller", vector.alias("entry")))
        product_means = entries.groupBy("fk_product").agg(avg("entry").alias("mean"))
        seller_sums = (
            self._by_product(product_means)
            .groupBy("fk_seller")
            .agg(F.sum("mean").alias("shared"))
        )
        matvec = (col("products") + 1) * vector - col("shared")
        return (
            sellers.join(seller_sums, "fk_seller")
            .withColumn("image", matvec)
            .drop("shared")
        )
