"""Infer missing product brands from the tokens in the model names of branded products."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    col,
    explode,
    lit,
    lower,
    regexp_extract_all,
    struct,
)

from pricewatch.operators.skew import skew_join
from pricewatch.vocabulary import UNKNOWN_BRAND

# Shorter tokens are mostly sizes, suffixes and fragments of part numbers.
_WORD = r"\p{L}{5,}"


def infer_missing_brands(
    products: DataFrame, min_support: int = 5, min_purity_pct: int = 90
) -> DataFrame:
    """Return a ``suggested_brand`` for each unbranded product, or null if its model name has no predictive token.

    A token predicts a brand if it occurs in at least ``min_support`` branded model names and at least
    ``min_purity_pct`` percent of those have that brand. The brand with the highest total support is suggested.
    """
    is_unbranded = col("brand").isin(UNKNOWN_BRAND, "")
    token = explode(
        array_distinct(regexp_extract_all(lower("model"), lit(_WORD), 0))
    ).alias("word")
    token_counts = (
        products.filter(~is_unbranded)
        .select("brand", token)
        .groupBy("word", "brand")
        .count()
    )
    predictive_tokens = (
        token_counts.groupBy("word")
        .agg(
            F.sum("count").alias("models"),
            F.max(struct("count", "brand")).alias("leader"),
        )
        .filter(col("models") >= min_support)
        .filter(100 * col("leader.count") >= min_purity_pct * col("models"))
        .select("word", "leader.*")
    )
    unbranded = products.filter(is_unbranded)
    votes = skew_join(
        unbranded.select("id_product", token),
        predictive_tokens,
        ["word"],
        row_id="id_product",
    )
    suggestions = (
        votes.groupBy("id_product", "brand")
        .agg(F.sum("count").alias("votes"))
        .groupBy("id_product")
        .agg(F.max(struct("votes", "brand"))["brand"].alias("suggested_brand"))
    )
    return unbranded.select("id_product", "model").join(
        suggestions, "id_product", "left"
    )
