"""Learn from manually labelled pages which price candidate on a page is the actual price.

The lowest candidate is often an instalment, so each distinct amount on a page is described by features:
where it was found, its surrounding text, and how it compares to the page's other amounts. The model is naive
Bayes with one log odds ratio per feature, and it predicts the amount with the highest total. Features are
hashed into a fixed number of buckets, which bounds the model size regardless of page content.
"""

import logging

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    avg,
    broadcast,
    coalesce,
    col,
    concat,
    count_if,
    datediff,
    explode,
    floor,
    get,
    inline,
    lit,
    log2,
    max_by,
    pmod,
    regexp_replace,
    rint,
    sequence,
    size,
    struct,
    to_date,
    transform,
    try_divide,
    when,
)

from pricewatch.functions.money import AMOUNT
from pricewatch.functions.stores import url_site
from pricewatch.operators.pages import with_candidates
from pricewatch.runtime.scratch import materialize

log = logging.getLogger(__name__)

NUM_FEATURE_BUCKETS = 1 << 18

# Number of characters of element text used as context on each side of an amount.
CONTEXT_MARGIN = 80


def build_page_labels(annotations: DataFrame) -> DataFrame:
    """Return a ``label`` per annotated fetch: the price if all non-null annotations agree, otherwise null."""
    min_price = F.min("checked_price")
    max_price = F.max("checked_price")
    return annotations.groupBy("fetch_id").agg(
        when(min_price == max_price, min_price).alias("label")
    )


def extract_page_features(fetches: DataFrame) -> DataFrame:
    """Return each fetch's ``options``: every distinct candidate ``value``, ascending, with its features (``cues``)."""
    candidates = col("ranked")
    run_starts = col("starts")

    # Candidates are sorted, so equal values form a contiguous run that begins at an index in run_starts.
    def build_option(start: Column, run_index: Column) -> Column:
        value = candidates[start]["value"]
        end = coalesce(get(run_starts, run_index + 1), size(candidates))
        occurrences = transform(
            sequence(start, end - 1), lambda index: candidates[index]
        )
        reasons = array_distinct(occurrences["reason"])
        ratio_to_next = try_divide(
            value.cast("double"), get(candidates, end)["value"].cast("double")
        )
        ratio_bucket = coalesce(floor(log2(ratio_to_next)).cast("string"), lit("none"))
        features = concat(
            array(
                _hash_feature("found by", col("site"), reasons),
                _hash_feature("below the next", ratio_bucket, size(reasons) > 1),
            ),
            array_distinct(
                transform(
                    occurrences["text"],
                    lambda text: _hash_feature("worded", _mask_numbers(text)),
                )
            ),
        )
        return struct(value.alias("value"), features.alias("cues"))

    def index_if_run_start(candidate: Column, index: Column) -> Column:
        return when(
            ~candidate["value"].eqNullSafe(get(candidates, index - 1)["value"]), index
        )

    pages = with_candidates(
        fetches.filter(col("html").isNotNull()), margin=CONTEXT_MARGIN
    ).withColumns(
        {
            "site": url_site(col("url")),
            "starts": array_compact(transform(candidates, index_if_run_start)),
        }
    )
    return pages.select(
        "fetch_id", "fetched_at", transform(run_starts, build_option).alias("options")
    )


def train(labelled_pages: DataFrame) -> DataFrame:
    """Learn a ``weight`` for each feature (``cue``) from featurized pages with a ``label``.

    Weights are scaled by 1000 and rounded, so that their sums don't depend on row order.
    """
    features = labelled_pages.select("label", inline("options")).withColumn(
        "cue", explode("cues")
    )
    is_positive = col("value") == col("label")
    counts = features.groupBy("cue").agg(
        count_if(is_positive).alias("right"), count_if(~is_positive).alias("wrong")
    )
    positives = col("right")
    negatives = col("wrong")
    global_window = Window.partitionBy()
    prior_odds = (F.sum(positives).over(global_window) + 1) / (
        F.sum(negatives).over(global_window) + 1
    )
    return counts.select(
        "cue",
        rint(1000 * F.log((positives / prior_odds + 1) / (negatives + 1))).alias(
            "weight"
        ),
    )


def predict_prices(page_features: DataFrame, weights: DataFrame) -> DataFrame:
    """Predict each page's ``picked_price``. Ties go to the lowest amount, so an untrained model predicts the minimum."""
    features = page_features.select("fetch_id", inline("options")).withColumn(
        "cue", explode("cues")
    )
    scores = (
        features.join(broadcast(weights), "cue", "left")
        .groupBy("fetch_id", "value")
        .agg(coalesce(F.sum("weight"), lit(0.0)).alias("score"))
    )
    predicted_price = max_by("value", struct("score", -col("value")))
    return scores.groupBy("fetch_id").agg(predicted_price.alias("picked_price"))


def train_and_predict_prices(
    fetches: DataFrame, annotations: DataFrame, held_out_days: int = 3
) -> DataFrame:
    """Train on all but the last ``held_out_days`` days, and predict a price for every page with a candidate.

    Logs the held-out accuracy of the model and of the lowest-price baseline.
    """
    fetch_date = to_date("fetched_at")
    is_held_out = (
        datediff(fetches.agg(F.max(fetch_date)).scalar(), fetch_date) < held_out_days
    )
    pages = materialize(
        extract_page_features(fetches)
        .join(build_page_labels(annotations), "fetch_id", "left")
        .withColumn("held_out", is_held_out)
    )
    weights = train(pages.filter(~col("held_out") & col("label").isNotNull()))
    baseline = pages.select(
        "fetch_id",
        "held_out",
        "label",
        get("options", 0)["value"].alias("lowest_price"),
    )
    predictions = materialize(baseline.join(predict_prices(pages, weights), "fetch_id"))

    accuracies = [
        avg((col(name) == col("label")).cast("int"))
        for name in ("picked_price", "lowest_price")
    ]
    count, model_accuracy, baseline_accuracy = (
        predictions.filter("held_out").agg(F.count("label"), *accuracies).first()
    )
    log.info(
        "Accuracy on %d held-out pages: model %s, lowest wins %s",
        count,
        model_accuracy,
        baseline_accuracy,
    )
    return predictions


def _hash_feature(namespace: str, *values: Column) -> Column:
    return pmod(F.hash(lit(namespace), *values), lit(NUM_FEATURE_BUCKETS))


def _mask_numbers(text: Column) -> Column:
    """Replace every number in the text with 0, e.g. 'em 0x de R$ 0 sem juros'."""
    return regexp_replace(text, rf"{AMOUNT}|\d+", "0")
