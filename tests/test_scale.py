"""Test the operators for large, skewed data: correctness, partition balance and physical plans."""

import itertools
import random
from collections.abc import Iterator
from fractions import Fraction

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    concat,
    desc,
    explode,
    floor,
    lag,
    lit,
    median,
    pmod,
    sequence,
    spark_partition_id,
    when,
)

from pricewatch.operators import skew
from pricewatch.operators.bloom import bloom_anti_join, bloom_semi_join
from pricewatch.operators.components import connected_components
from pricewatch.operators.history import price_history_intervals
from pricewatch.operators.medians import median_prices
from pricewatch.operators.numbering import number_rows
from pricewatch.operators.similarity import find_similar_sets
from pricewatch.queries import inputs, market, reports
from pricewatch.runtime import sizes
from pricewatch.runtime.scratch import materialize
from pricewatch.runtime.session import settings
from tests.support import assert_same_rows, frame, get_physical_plan, write_tables

ROWS = 30_000


@pytest.fixture
def skewed(spark):
    """Return a DataFrame where hot key 0 has a third of the rows, all with the same time value."""
    is_hot = col("id") % 3 == 0
    return spark.range(ROWS).select(
        "id",
        when(is_hot, 0).otherwise(col("id") % 997).alias("key"),
        when(is_hot, 5).otherwise(col("id") % 11).alias("time"),
        pmod(F.hash("id"), lit(1000)).alias("value"),
    )


@pytest.fixture
def large_dimensions(spark, tmp_path) -> Iterator[str]:
    """Yield a warehouse path with seller and product tables too large to broadcast. Half the listings reference ID 0."""
    dimension_ids = [i * (i % 2) for i in range(3100)]
    foreign_keys = [
        {"fk_product": key, "fk_seller": key, "fk_fornecedor": 1}
        for key in dimension_ids
    ]
    warehouse_dir = write_tables(
        tmp_path,
        fornecedores=[(1, "kabum", "kabum")],
        sellers=[(seller_id, f"Loja {seller_id}", 1) for seller_id in range(3000)],
        products=[
            (product_id, "LG", f"p_{product_id}", "TV", "")
            for product_id in range(3000)
        ],
        listings=[
            {"id_list": listing_id, "url": f"/{listing_id}", **row}
            for listing_id, row in enumerate(foreign_keys)
        ],
    )
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "6k"}):
        yield warehouse_dir


def get_max_key_fraction(df, *keys) -> float:
    return df.groupBy(*keys).count().agg(F.max("count") / F.sum("count")).first()[0]


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_regular_join_and_balances_partitions(
    spark, skewed, no_broadcast, how
):
    lookup_df = spark.range(900).select(
        (col("id") % 600).alias("key"), col("id").alias("label")
    )
    joined_df = skew.skew_join(skewed, lookup_df, ["key"], how, row_id="id")
    assert "Broadcast" not in get_physical_plan(joined_df)
    assert_same_rows(joined_df, skewed.join(lookup_df, "key", how))
    assert get_max_key_fraction(joined_df, spark_partition_id()) < 0.2


@pytest.mark.parametrize(
    "query",
    [reports.daily_price_trend, reports.report_view, reports.price_rating_points],
)
def test_large_dimension_joins_are_lazy_and_scan_listings_once(spark, data_dir, query):
    conf = {
        "spark.sql.autoBroadcastJoinThreshold": "1k",
        "spark.sql.maxMetadataStringLength": "2000",
    }
    get_job_ids = spark.sparkContext.statusTracker().getJobIdsForGroup
    with settings(spark, conf):
        job_ids_before = set(get_job_ids())
        plan = get_physical_plan(query(spark, data_dir))
        assert set(get_job_ids()) <= job_ids_before
    assert plan.count("listings.parquet") == 1 and "SortMergeJoin" in plan


def test_listings_join_large_dimensions_without_sort(spark, large_dimensions):
    joined_df = reports.denormalize_listings(spark, large_dimensions)
    assert (
        "Sort" not in get_physical_plan(joined_df)
        and get_physical_plan(joined_df).count("ShuffledHashJoin") == 2
    )
    expected = [
        (n, f"Loja {n * (n % 2)}", f"p_{n * (n % 2)}")
        for n in range(3100)
        if n * (n % 2) < 3000
    ]
    assert_same_rows(joined_df.select("id_list", "seller", "product_code"), expected)


@pytest.mark.parametrize("query", [reports.report_view, inputs.read_tracked])
def test_tracked_listings_join_large_dimensions_without_sort(
    spark, large_dimensions, query
):
    tracked_df = query(spark, large_dimensions)
    assert "Sort" not in get_physical_plan(
        tracked_df
    ) and "ShuffledHashJoin" in get_physical_plan(tracked_df)
    expected = [(n, n * (n % 2), "KaBuM!") for n in range(3100) if n * (n % 2) < 3000]
    assert_same_rows(tracked_df.select("id_list", "id_product", "fornecedor"), expected)


def test_broadcast_check_uses_uncompressed_size_and_stored_tables_are_not_copied(spark):
    compressible_df = materialize(
        spark.range(2000, numPartitions=1).withColumn("text", lit("x" * 1000))
    )
    with settings(
        spark,
        {
            "spark.sql.autoBroadcastJoinThreshold": str(
                4 * sizes.estimate_size_bytes(compressible_df)
            )
        },
    ):
        assert sizes.materialize_if_computed(compressible_df) is compressible_df
        assert not sizes.fits_broadcast(compressible_df) and sizes.fits_broadcast(
            compressible_df.filter("id < 3")
        )
        assert "Broadcast" not in get_physical_plan(
            skew.skew_join(spark.range(10**5), compressible_df, ["id"], row_id="id")
        )
        assert not sizes.fits_broadcast(
            spark.range(1).select(explode(sequence("id", lit(10**5))))
        )


def test_exploded_rows_are_not_broadcast_when_joining_large_table(spark):
    seed_df = materialize(spark.range(20, numPartitions=1))
    lookup_df = materialize(spark.range(ROWS).toDF("key"))
    exploded_df = seed_df.select(
        "id", explode(sequence("id", col("id") + 1999)).alias("key")
    )
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "20k"}):
        joined_df = skew.skew_join(exploded_df, lookup_df, ["key"], row_id="id")
        assert (
            "Broadcast" not in get_physical_plan(joined_df)
            and joined_df.count() == 20 * 2000
        )


def test_large_compressible_token_sets_are_not_broadcast(spark):
    tokens = array(
        *[
            concat(lit(letter * 300), floor(col("id") / 2).cast("string"))
            for letter in "abc"
        ]
    )
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "100k"}):
        pairs_df = find_similar_sets(
            spark.range(1000).withColumn("words", tokens), Fraction(1, 2)
        )
        assert "Broadcast" not in get_physical_plan(pairs_df)
        assert_same_rows(
            pairs_df.select("id_a", "id_b"),
            [(id_a, id_a + 1) for id_a in range(0, 1000, 2)],
        )


def test_sampling_preserves_scan_parallelism_and_detects_hot_key(spark, skewed):
    materialized_df = materialize(skewed.repartition(100))
    with settings(spark, {"spark.sql.files.maxPartitionBytes": "1k"}):
        sample_df = skew._sample_by_hash_bucket(materialized_df, ["key"], ["id"])
        assert "Coalesce" not in get_physical_plan(sample_df)
        hot_key_flags = [row.id % 3 == 0 for row in sample_df.collect()]
    assert 0.25 < sum(hot_key_flags) / len(hot_key_flags) < 0.42


def test_repeated_lookup_shuffles_large_side_once(spark, skewed, no_broadcast):
    lookup_df = materialize(spark.range(900).toDF("key"))
    with skew.repeated_lookup(skewed, lookup_df, ["key"], row_id="id") as join:
        assert join(lookup_df).count() == skewed.filter("key < 900").count()
        assert get_physical_plan(join(lookup_df)).count("ENSURE_REQUIREMENTS") == 1


def test_bloom_filter_splits_rows_without_false_negatives(spark, skewed, no_broadcast):
    keys_df = spark.range(0, ROWS, 10)
    candidates_df = bloom_semi_join(skewed, keys_df)
    unmatched_df = bloom_anti_join(skewed, keys_df)
    assert (
        unmatched_df.filter("id % 10 = 0").isEmpty()
        and candidates_df.count() < 0.101 * ROWS
    )
    assert (
        candidates_df.count() + unmatched_df.count() == ROWS
        and "SortMergeJoin" not in get_physical_plan(candidates_df)
    )


def test_hot_group_is_split_into_small_ordered_slices(skewed):
    sliced_df = skew.slice_hot_groups(skewed, ["key"], ["time", "id"])
    assert get_max_key_fraction(sliced_df, "key", skew.SLICE) < 0.08
    slice_delta = col(skew.SLICE) - lag(skew.SLICE).over(
        Window.partitionBy("key").orderBy("time", "id")
    )
    assert sliced_df.select(slice_delta.alias("step")).filter("step < 0").isEmpty()


def test_price_history_partition_count_scales_with_input_size(skewed, monkeypatch):
    listings_df = materialize(
        skewed.selectExpr(
            *("id AS id_list", "key AS fk_product", "1 AS fk_fornecedor", "'' AS url"),
            *(
                "TIMESTAMP_NTZ '2025-03-01' AS created_at",
                "CAST(id DIV 10000 AS DECIMAL(18, 2)) AS price",
            ),
        )
    )
    monkeypatch.setattr(
        sizes,
        "_SCANNED_BYTES_PER_SORT",
        sizes.estimate_source_bytes(listings_df) // 40,
        raising=False,
    )
    intervals_df = price_history_intervals(listings_df)
    assert get_max_key_fraction(intervals_df, spark_partition_id()) < 0.06
    expected_df = listings_df.groupBy("fk_product", "price").agg(
        F.min("id_list"), F.count("*")
    )
    assert_same_rows(
        intervals_df.select("fk_product", "price", "first_id_list", "observations"),
        expected_df,
    )


def test_preceding_max_carries_across_slices(skewed):
    value = when(col("value") < 2, col("id"))
    preceding_window = (
        Window.partitionBy("key")
        .orderBy("time", "id")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    actual_df = skew.with_preceding_max(skewed, "best", value, ["key"], ["time", "id"])
    assert_same_rows(
        actual_df.select("id", "best"),
        skewed.select("id", F.max(value).over(preceding_window)),
    )


def test_rows_are_numbered_in_order_across_partitions(spark, no_broadcast):
    numbered_df, count = number_rows(
        spark.range(5000).orderBy(desc("id")), "number", after=100
    )
    assert count == 5000 and len(numbered_df.inputFiles()) > 1
    assert_same_rows(
        numbered_df,
        [(5100 - row_number, row_number) for row_number in range(101, 5101)],
    )


def test_medians_are_exact(skewed):
    prices_df = skewed.select(
        "key", (col("value") / 100).cast("decimal(18,2)").alias("price")
    )
    expected_df = prices_df.groupBy("key").agg(F.count("*"), median("price"))
    medians_df = median_prices(prices_df, "key")
    assert_same_rows(
        medians_df.withColumn("median_price", col("median_price").cast("double")),
        expected_df,
    )


def test_connected_components_resolve_long_chains_across_partitions(spark):
    nodes = random.Random(3).sample(range(-400, 400), 700)
    groups = [nodes[:300], sorted(nodes[300:500]), nodes[500:502]]
    edges = [pair for group in groups for pair in itertools.pairwise(group)]
    edges += [(nodes[502], node) for node in nodes[502:]] + edges[:20]
    expected = [
        (node, min(group))
        for group in [*groups, nodes[502:]]
        for node in group
        if node != min(group)
    ]
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        for edges_per_block in (50, len(edges)):
            assert_same_rows(
                connected_components(
                    frame(spark, "a long, b long", edges), edges_per_block
                ),
                expected,
            )


@pytest.mark.parametrize(
    "threshold", [Fraction(1, 2), Fraction(2, 3), Fraction(4, 5), Fraction(1)]
)
def test_similarity_join_matches_brute_force_jaccard(spark, threshold):
    rng, token_sets = random.Random(5), [set()]
    for size in [*range(1, 22), 29, 30, 40, 55, 150, 200]:
        base_tokens = rng.sample(range(3 * size), size)
        for _ in range(6):
            num_dropped = rng.randint(0, size // 4)
            num_added = rng.randint(0, size // 4)
            token_sets.append(
                set(rng.sample(base_tokens, size - num_dropped))
                | set(rng.sample(range(3 * size), num_added))
            )
    expected = [
        (id_a, id_b, len(set_a & set_b) / len(set_a | set_b))
        for (id_a, set_a), (id_b, set_b) in itertools.combinations(
            enumerate(token_sets), 2
        )
        if Fraction(len(set_a & set_b), len(set_a | set_b)) >= threshold
    ]
    df = frame(
        spark,
        "id long, words array<string>",
        [(n, list(map(str, tokens))) for n, tokens in enumerate(token_sets)],
    )
    assert_same_rows(
        find_similar_sets(df, threshold).select("id_a", "id_b", "similarity"), expected
    )


@pytest.mark.parametrize(
    "query",
    [
        *(
            reports.best_covered_timelines,
            market.collection_gaps,
            market.rival_price_as_of,
            market.suspect_prices,
        ),
        *(
            market.similar_title_pairs,
            market.warehouse_integrity_audit,
            market.matched_price_index,
        ),
    ],
)
def test_plans_avoid_python_udfs_and_use_equi_joins(spark, data_dir, query):
    plan = get_physical_plan(query(spark, data_dir))
    assert not [
        node
        for node in ("EvalPython", "MapInArrow", "CartesianProduct", "NestedLoop")
        if node in plan
    ]


def test_price_trend_prunes_columns_and_shuffles_only_aggregates(spark, data_dir):
    with settings(spark, {"spark.sql.maxMetadataStringLength": "2000"}):
        plan = get_physical_plan(reports.daily_price_trend(spark, data_dir))
    assert plan.count("Exchange hashpartitioning") == 1
    assert "IsNotNull(fk_fornecedor)" in plan
    assert not [
        column
        for column in ("url", "prazo_entrega", "avaliacao", "frete_price", "model")
        if column in plan
    ]
