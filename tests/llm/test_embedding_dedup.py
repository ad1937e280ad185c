"""Tests that collision counting finds the same near-duplicate pairs as brute-force vector comparison."""

import math

import numpy as np
import pytest

from pricewatch.llm import queries
from pricewatch.llm.embedding_dedup import (
    _assign_regions,
    calibrate,
    calibrate_from_sample,
    find_colliding_pairs,
    find_near_duplicate_vectors,
)
from tests.llm.corpus import find_connected_components, with_conflicting_columns
from tests.support import assert_same_rows, frame, read_stored_rows

VECTORS_SCHEMA = "vec_id long, embedding array<double>"


def brute_force(vectors: dict[int, list[float]]) -> list[tuple]:
    ids = np.array(list(vectors))
    rows = np.array(list(vectors.values()))
    unit_vectors = rows / np.linalg.norm(rows, axis=1, keepdims=True)
    adjacency = (unit_vectors @ unit_vectors.T >= 0.9) & ~np.eye(len(ids), dtype=bool)
    component_ids = find_connected_components(
        vectors, ids[np.argwhere(adjacency)].tolist()
    )
    return [
        (i, int(degree), component_ids[i], component_ids[i] == i)
        for i, degree in zip(vectors, adjacency.sum(axis=1))
    ]


def generate_vectors_at_cosine(
    rng: np.random.Generator, rows: np.ndarray, cosine: float
) -> np.ndarray:
    """Generate a random unit vector for each row with exactly the given cosine similarity to it."""
    unit_vectors = rows / np.linalg.norm(rows, axis=1, keepdims=True)
    orthogonal = rng.normal(size=rows.shape)
    orthogonal -= unit_vectors * (orthogonal * unit_vectors).sum(axis=1, keepdims=True)
    return cosine * unit_vectors + math.sqrt(
        1 - cosine**2
    ) * orthogonal / np.linalg.norm(orthogonal, axis=1, keepdims=True)


def test_sample_embeddings_match_brute_force(spark, data_dir):
    vectors = {
        row["vec_id"]: row["embedding"]
        for row in read_stored_rows(data_dir, "embeddings")
    }
    assert_same_rows(
        queries.embedding_duplicates(spark, data_dir), brute_force(vectors)
    )


def test_duplicates_chains_and_clusters_exceeding_region_size(spark, no_broadcast):
    rng = np.random.default_rng(1)
    base_vectors = rng.normal(size=(200, 32))
    chain = [rng.normal(size=(1, 32))]
    for _ in range(20):
        chain.append(generate_vectors_at_cosine(rng, chain[-1], 0.94))
    clusters = [
        generate_vectors_at_cosine(rng, base_vectors[[i] * 120], cosine)
        for i, cosine in [(0, 0.99), (0, 0.95), (1, 0.95)]
    ]
    rows = np.concatenate(
        [
            base_vectors,
            *chain,
            *clusters,
            base_vectors[:5],
            3 * base_vectors[:5],
            clusters[0][:3],
            clusters[2][:3],
        ]
    )
    vectors = dict(enumerate(rng.permutation(rows).tolist()))
    result = find_near_duplicate_vectors(
        frame(spark, VECTORS_SCHEMA, vectors.items()), recall=1 - 1e-7, region_size=32
    )
    assert_same_rows(result, brute_force(vectors))


def test_recall_at_threshold_and_no_false_positives_below_it(spark):
    rng = np.random.default_rng(2)
    rows = rng.normal(size=(2000, 64))
    rows = np.concatenate(
        [
            rows,
            generate_vectors_at_cosine(rng, rows[:1000], 0.900001),
            generate_vectors_at_cosine(rng, rows[1000:], 0.899999),
        ]
    )
    result = find_near_duplicate_vectors(
        frame(spark, VECTORS_SCHEMA, enumerate(rows.tolist())), region_size=128
    )
    link_counts = dict(result.select("vec_id", "n_links").collect())
    assert sum(link_counts[i] for i in range(1000)) >= 970
    assert not any(link_counts[i] for i in range(1000, 2000))


def generate_correlated_vectors(rng: np.random.Generator, count: int) -> np.ndarray:
    """Generate unit vectors with a pairwise cosine similarity of about 0.7."""
    rows = math.sqrt(0.7) + math.sqrt(0.3) * rng.standard_normal(
        (count, 256), np.float32
    )
    return rows / np.linalg.norm(rows, axis=1, keepdims=True)


def test_calibration_keeps_regions_small_and_recall_high_for_correlated_vectors():
    rng, count = np.random.default_rng(5), 100_000
    unit_vectors = generate_correlated_vectors(rng, count)
    plan = calibrate_from_sample(unit_vectors[:1000], count, 0.9, 0.99, 1024)
    neighbors = generate_vectors_at_cosine(rng, unit_vectors[:2000], 0.9)
    regions = [
        _assign_regions(unit_vectors, plan, division)
        for division in range(plan.divisions)
    ]
    same_region = [
        region_ids[:2000] == _assign_regions(neighbors, plan, division)
        for division, region_ids in enumerate(regions)
    ]
    sizes = np.concatenate(
        [np.unique(region_ids, return_counts=True)[1] for region_ids in regions]
    )
    assert (
        np.any(same_region, axis=0).mean() >= 0.98
        and sizes.max() < 3000
        and np.square(sizes).sum() < count**2 / 3
    )


def test_recall_for_correlated_vectors(spark):
    rng = np.random.default_rng(6)
    rows = generate_correlated_vectors(rng, 1000).astype(np.float64)
    assert calibrate_from_sample(rows, 2000, 0.9, 0.95, 128).centre is not None
    rows = np.concatenate([rows, generate_vectors_at_cosine(rng, rows, 0.900001)])
    result = find_near_duplicate_vectors(
        frame(spark, VECTORS_SCHEMA, enumerate(rows.tolist())),
        recall=0.95,
        region_size=128,
    )
    assert (
        result.filter("n_links = 1 AND component_id = vec_id % 1000").count()
        >= 0.93 * 2000
    )


def test_edge_case_vectors(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [1.0, math.nan],
        [math.inf, 1.0],
        [1.0, -math.inf],
    ] * 2
    rows = [
        *enumerate(invalid_vectors, 10),
        (1, [1.0, 1.0]),
        (1, [1.0, 1.0]),
        (1, None),
        (2, [1e300, 1e300]),
    ]
    rows += [
        (3, [1e-300, 1e-300]),
        (4, [1.0, 1.0, 0.0]),
        (5, [-1.0, -1.0]),
        (None, [1.0, 1.0]),
    ]
    result = find_near_duplicate_vectors(
        with_conflicting_columns(
            frame(spark, VECTORS_SCHEMA, rows), "content", "n_links"
        )
    )
    singletons = [
        (i, 0, i, True) for i in (4, 5, None, *range(10, 10 + len(invalid_vectors)))
    ]
    assert_same_rows(
        result, [(1, 2, 1, True), (2, 2, 1, False), (3, 2, 1, False), *singletons]
    )


def test_empty_input_returns_no_rows(spark):
    assert find_near_duplicate_vectors(frame(spark, VECTORS_SCHEMA, [])).collect() == []


def test_sorted_window_collisions_match_brute_force():
    query_points, points = np.random.default_rng(3).normal(size=(2, 12, 300))
    counts = (np.abs(query_points[:, :, None] - points[:, None, :]) < 0.7).sum(axis=0)
    pairs = np.concatenate(
        [
            np.column_stack(batch)
            for batch in find_colliding_pairs(query_points, points, 0.7, 7)
        ]
    )
    assert pairs.tolist() == np.argwhere(counts >= 7).tolist()


@pytest.mark.parametrize("vectors", [0, 10**4, 10**10])
def test_calibration_meets_target_recall_at_any_scale(vectors):
    plan = calibrate(vectors, 0.9, 0.99, region_size=1024)
    assert plan.recall >= 0.99 and vectors / plan.regions <= 1024


@pytest.mark.parametrize("dimensions", [3, 64, 384])
def test_few_divisions_colocate_similar_pairs_among_a_billion_vectors(dimensions):
    rng = np.random.default_rng(4)
    plan = calibrate(10**9, 0.9, 0.99, region_size=1024)
    rows = rng.normal(size=(4000, dimensions))
    neighbors = generate_vectors_at_cosine(rng, rows, 0.9)
    same_region = [
        _assign_regions(rows, plan, division)
        == _assign_regions(neighbors, plan, division)
        for division in range(plan.divisions)
    ]
    assert plan.divisions <= 55 and np.any(same_region, axis=0).mean() >= 0.99
