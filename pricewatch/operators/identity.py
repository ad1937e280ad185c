"""Entity resolution: match products and titles that refer to the same item, so its full history can be queried."""

from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit

from pricewatch.functions.text import word_set
from pricewatch.functions.titles import product_code
from pricewatch.operators.components import connected_components, build_edges_by_key
from pricewatch.operators.similarity import find_similar_sets
from pricewatch.operators.skew import skew_join
from pricewatch.runtime.scratch import materialize


def product_identity_groups(listings: DataFrame, products: DataFrame) -> DataFrame:
    """Group products into connected components, linked directly or transitively by shared URLs and codes.

    ``group_id`` is the group's lowest product id.
    """
    product_urls = (
        listings.filter(col("url") != "")
        .select("url", col("fk_product").alias("id_product"))
        .distinct()
    )
    product_urls = materialize(product_urls.join(products, "id_product", "left_semi"))
    edges = build_edges_by_key(product_urls, "id_product", "url").unionByName(
        build_edges_by_key(products, "id_product", "code")
    )
    components = connected_components(edges).toDF("id_product", "group_id")
    group_sizes = components.groupBy("group_id").agg(
        (count("*") + 1).alias("group_size")
    )
    grouped = products.join(components, "id_product", "left").withColumn(
        "group_id", coalesce("group_id", "id_product")
    )
    with_sizes = skew_join(
        grouped, group_sizes, ["group_id"], "left", row_id="id_product"
    )
    return with_sizes.select(
        "id_product", "group_id", coalesce("group_size", lit(1)).alias("group_size")
    )


def title_word_sets(snapshot: DataFrame) -> DataFrame:
    """Return each distinct product code in a snapshot as ``id``, with its tokenized title as ``words``."""
    titles = snapshot.select("produto").dropna().distinct()
    canonical_titles = titles.groupBy(product_code(col("produto")).alias("id")).agg(
        F.min("produto").alias("produto")
    )
    return canonical_titles.select("id", word_set(col("produto")).alias("words"))


def similar_title_pairs(
    snapshot: DataFrame, threshold: Fraction = Fraction(4, 5)
) -> DataFrame:
    """Return all pairs of product codes whose titles have a Jaccard similarity of at least ``threshold``."""
    pairs = find_similar_sets(materialize(title_word_sets(snapshot)), threshold)
    return pairs.select(
        col("id_a").alias("code_a"), col("id_b").alias("code_b"), "similarity"
    )
