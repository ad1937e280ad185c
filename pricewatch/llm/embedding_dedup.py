"""Near-duplicate detection for embeddings using collision counting on sorted projections (Huang et al., "Query-Aware
Locality-Sensitive Hashing for Approximate Nearest Neighbor Search", 2015).

Unit vectors are projected onto random lines, and each projection is sorted. Two vectors collide on a line if one
falls within a window centred on the other. Similar pairs collide on most lines and dissimilar pairs on few. Pairs
that reach a minimum collision count, calibrated for the target recall, are verified by exact cosine similarity.

A window covers a fixed fraction of the sorted vectors, so counting collisions globally would be quadratic. Vectors
are therefore bucketed into regions by cross-polytope LSH, which picks the closest signed random axis at each of a few
levels. This separates far fewer similar pairs than random hyperplanes do (Andoni et al., "Practical and Optimal LSH
for Angular Distance", 2015). Several independent hash tables, called divisions, recover the pairs that a single one
misses; calibration accounts for both bucketing and collision counting. Embeddings that share a mean direction would
produce skewed regions, so they are mean-centred before hashing, and calibration then uses the centred angles.

Tasks emit link counts and spanning edges, never all pairs. Exact duplicates are removed first, and oversized regions
are split into blocks. Comparisons are skipped within dense clusters (the ``crowd`` column), where the triangle
inequality guarantees that every pair is linked.
"""

import math
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    col,
    equal_null,
    exists,
    explode,
    forall,
    greatest,
    least,
    lit,
    pmod,
    posexplode,
    sequence,
    struct,
    when,
    xxhash64,
    zeroifnull,
)

from pricewatch.llm.arrays import list_array
from pricewatch.llm.common import deduplicate_by_content, lean_scope
from pricewatch.operators.components import find_local_components, with_component
from pricewatch.operators.skew import skew_join
from pricewatch.runtime.scratch import materialize

# Half-width of the collision window, in units of the distance between two unit vectors at the threshold.
_COLLISION_WINDOW = 1.5
_MAX_AXES = 128
_TRIAL_PAIRS = 1 << 15
_DIVISIONS_PER_PASS = 3
_QUERIES_PER_STRIPE = 128
_SAMPLE_SIZE = 1024
_MIN_CLUSTER_SAMPLES = 4


class Calibration(NamedTuple):
    """LSH search parameters and the expected recall for pairs whose cosine similarity equals the threshold."""

    divisions: int
    levels: int
    axes: int
    lines: int
    window: float
    collisions: int
    recall: float
    centre: np.ndarray | None = None

    @property
    def regions(self) -> int:
        """The number of regions in a division."""
        return (2 * self.axes) ** self.levels


def calibrate(
    num_vectors: int,
    threshold: float,
    recall: float,
    region_size: int,
    lines: int = 32,
    centred_cosine: float | None = None,
) -> Calibration:
    """Choose the highest collision count and fewest divisions that meet ``recall``, using a binomial model for each.

    ``centred_cosine`` is the cosine similarity of a pair at the threshold after mean-centring, if centring is used.
    """
    if not (0 < threshold < 1 and 0 < recall < 1):
        raise ValueError("The threshold and the recall must lie between 0 and 1")
    p_collision = math.erf(_COLLISION_WINDOW / math.sqrt(2))
    pmf = [
        math.comb(lines, k) * p_collision**k * (1 - p_collision) ** (lines - k)
        for k in range(lines + 1)
    ]
    min_collisions = max(
        k for k in range(lines + 1) if sum(pmf[k:]) >= math.sqrt(recall)
    )
    p_candidate = sum(pmf[min_collisions:])

    num_regions = max(1, num_vectors / region_size)
    levels = math.ceil(math.log(num_regions, 2 * _MAX_AXES))
    axes = math.ceil(num_regions ** (1 / max(1, levels)) / 2)
    p_miss = (
        1 - _estimate_collision_probability(axes, centred_cosine or threshold) ** levels
    )
    divisions = math.ceil(math.log(1 - recall / p_candidate, p_miss)) if levels else 1
    window = _COLLISION_WINDOW * math.sqrt(2 - 2 * threshold)
    return Calibration(
        divisions,
        levels,
        axes,
        lines,
        window,
        min_collisions,
        p_candidate * (1 - p_miss**divisions),
    )


def calibrate_from_sample(
    sample: np.ndarray,
    num_vectors: int,
    threshold: float,
    recall: float,
    region_size: int,
) -> Calibration:
    """Run ``calibrate``, centring on the mean of the sampled unit vectors if that substantially reduces the cost.

    Centring widens the angles between vectors near the mean. The recall target holds for all but the nearest 5%.
    """

    def estimate_cost(plan: Calibration) -> float:
        first_level = plan._replace(levels=1)
        sizes = [
            np.unique(
                _assign_regions(sample, first_level, division), return_counts=True
            )[1]
            for division in range(4)
        ]
        p_same_region = (
            np.mean([(size * (size - 1)).sum() for size in sizes]) / len(sample) ** 2
        )
        return plan.divisions * max(
            region_size, num_vectors * p_same_region**plan.levels
        )

    baseline = calibrate(num_vectors, threshold, recall, region_size)
    if not baseline.levels or len(sample) < _MIN_CLUSTER_SAMPLES:
        return baseline
    centre = sample.mean(axis=0)
    sq_distance_p5 = np.quantile(np.square(sample - centre).sum(axis=1), 0.05)
    if sq_distance_p5 <= 1 - threshold:
        return baseline
    centred_cosine = min(threshold, 1 - (1 - threshold) / sq_distance_p5)
    # Vectors that share a mean direction are all fairly similar, so more projections are needed to separate them.
    centred = calibrate(
        num_vectors, threshold, recall, region_size, 2 * baseline.lines, centred_cosine
    )._replace(centre=centre)
    return (
        centred if 1.5 * estimate_cost(centred) < estimate_cost(baseline) else baseline
    )


def find_near_duplicate_vectors(
    embeddings: DataFrame,
    threshold: float = 0.9,
    recall: float = 0.99,
    region_size: int = 1024,
) -> DataFrame:
    """Return each ``vec_id`` with ``n_links``, ``component_id`` (its connected component's lowest id) and ``kept``.

    Pairs with a double-precision cosine similarity below ``threshold`` are never linked. Pairs exactly at the
    threshold are found with probability at least ``recall``, and more similar pairs almost always. Each task holds
    at most about four times ``region_size`` vectors.

    An ``embedding`` that is null, empty or zero, or contains a null or non-finite value, has no links. Vectors of
    different dimensions are never linked. Duplicate ids are reduced to one row with the maximum valid embedding.
    Rows with a null id collapse to a single row without links. Other columns are ignored, and empty input produces
    empty output.
    """
    with lean_scope(embeddings.sparkSession) as retain_result:
        with lean_scope(embeddings.sparkSession) as retain_intermediate:
            vectors = materialize(_prepare_vectors(embeddings))
            points, duplicates = deduplicate_by_content(vectors.dropna())
            num_points = points.count()
            stride = math.ceil(max(1, num_points) / _SAMPLE_SIZE)
            samples = _sample_by_length(points, stride)
            plan = calibrate_from_sample(
                max(samples, key=len, default=[]),
                num_points,
                threshold,
                recall,
                region_size,
            )
            centroids = _find_cluster_centroids(
                samples,
                threshold,
                fewest=max(_MIN_CLUSTER_SAMPLES, region_size / 2 / stride),
            )
            points = retain_intermediate(
                _assign_regions_and_clusters(points, plan, centroids, threshold)
            )
            id_mapping = vectors.select("id").join(duplicates, "id", "left")
            id_mapping = retain_intermediate(
                id_mapping.withColumn("original", coalesce("original", "id"))
            )

        def search_group(key: tuple[pa.Scalar, ...], tile: pa.Table) -> pa.Table:
            return _search_tile(tile, key[0].as_py(), key[2] == key[3], plan, threshold)

        # Every division shuffles all vectors, so process a few per pass to limit disk usage.
        tiles, links = _explode_to_tiles(
            points, 2 * region_size
        ), _get_guaranteed_links(points)
        for start in range(0, plan.divisions, _DIVISIONS_PER_PASS):
            pass_tiles = tiles.filter(
                col("division").between(start, start + _DIVISIONS_PER_PASS - 1)
            )
            pass_links = pass_tiles.groupBy(
                "division", "region", "low", "high"
            ).applyInArrow(search_group, links.schema)
            links = links.union(materialize(pass_links))

        degrees = links.groupBy(col("id").alias("original")).agg(
            F.sum("links").alias("links")
        )
        link_counts = skew_join(id_mapping, degrees, ["original"], "left", row_id="id")
        result = with_component(
            link_counts,
            "id",
            id_mapping.union(links.select("id", "root")),
            "component_id",
        )
        result = result.select(
            "id", zeroifnull("links"), "component_id", equal_null("id", "component_id")
        )
        return retain_result(result.toDF("vec_id", "n_links", "component_id", "kept"))


def _prepare_vectors(embeddings: DataFrame) -> DataFrame:
    """Return one row per ``id`` with its embedding as ``content``, which is null if it has no valid embedding."""
    embedding = col("embedding")
    is_valid = forall(embedding, lambda x: F.abs(x) < math.inf) & exists(
        embedding, lambda x: x != 0
    )
    valid_embedding = when(is_valid & col("vec_id").isNotNull(), embedding)
    return embeddings.groupBy(col("vec_id").cast("long").alias("id")).agg(
        F.max(valid_embedding).alias("content")
    )


def _get_guaranteed_links(points: DataFrame) -> DataFrame:
    """Return each ``id``, its cluster's ``root`` if any, and its count of ``links`` to duplicates and cluster peers."""
    by_cluster = points.filter(col("crowd") > 0).groupBy("crowd")
    # Safe to broadcast: the number of clusters is bounded by the sample size.
    clusters = broadcast(
        by_cluster.agg(F.sum("copies").alias("peers"), F.min("id").alias("root"))
    )
    return points.join(clusters, "crowd", "left").select(
        "id", "root", (coalesce("peers", "copies") - 1).alias("links")
    )


def _random_directions(dimensions: int, count: int, seed: int) -> np.ndarray:
    """Return a Gaussian projection matrix with one direction per column, seeded to be identical across tasks."""
    return np.random.RandomState(seed).standard_normal((dimensions, count))


def _cross_polytope_hash(projections: np.ndarray) -> np.ndarray:
    """Return the index of the signed axis with the largest projection, taken along the last dimension."""
    return np.concatenate([projections, -projections], axis=-1).argmax(axis=-1)


def _estimate_collision_probability(num_axes: int, cosine: float) -> float:
    """Estimate the hash collision probability of two vectors with similarity ``cosine``, minus three standard errors.

    In any number of dimensions, their projections onto a Gaussian axis are normal with correlation ``cosine``.
    """
    base, noise = np.random.default_rng(0).standard_normal(
        (2, _TRIAL_PAIRS, num_axes), np.float32
    )
    collision_rate = np.mean(
        _cross_polytope_hash(base)
        == _cross_polytope_hash(cosine * base + math.sqrt(1 - cosine**2) * noise)
    )
    return max(
        float(collision_rate) - 1.5 / math.sqrt(_TRIAL_PAIRS), 1 / (2 * num_axes)
    )


def _assign_regions(
    unit_vectors: np.ndarray, plan: Calibration, division: int
) -> np.ndarray:
    """Hash each vector to a region of the given division. Vectors of different dimensions never share a region."""
    num_vectors, dimensions = unit_vectors.shape
    if plan.centre is not None and len(plan.centre) == dimensions:
        unit_vectors = unit_vectors - plan.centre
    projections = unit_vectors @ _random_directions(
        dimensions, plan.levels * plan.axes, seed=1 + division
    )
    hashes = _cross_polytope_hash(
        projections.reshape(num_vectors, plan.levels, plan.axes)
    )
    return dimensions * plan.regions + hashes @ (2 * plan.axes) ** np.arange(
        plan.levels
    )


def _scale_vectors(vectors: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return equal-length vectors as float64 rows, plus norms. Power-of-two scaling is exact and prevents overflow."""
    matrix = vectors.flatten().to_numpy().astype(np.float64).reshape(len(vectors), -1)
    matrix = np.ldexp(matrix, -np.frexp(np.abs(matrix).max(axis=1, keepdims=True))[1])
    return matrix, np.linalg.norm(matrix, axis=1)


def _unit_vectors_by_length(
    batch: pa.RecordBatch,
) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
    lengths = pc.list_value_length(batch["content"])
    for length in lengths.unique():
        group = batch.filter(pc.equal(lengths, length))
        matrix, norms = _scale_vectors(group["content"])
        yield group, matrix / norms[:, None]


def _sample_by_length(points: DataFrame, stride: int) -> list[np.ndarray]:
    """Sample about one in ``stride`` points, up to a fixed limit, and return unit vectors grouped by dimension."""
    sample_df = (
        points.filter(pmod(xxhash64("id"), stride) == 0)
        .orderBy("id")
        .limit(2 * _SAMPLE_SIZE)
    )
    batches = sample_df.toArrow().combine_chunks().to_batches()
    return [
        unit_vectors
        for batch in batches
        for _, unit_vectors in _unit_vectors_by_length(batch)
    ]


def _find_cluster_centroids(
    samples: list[np.ndarray], threshold: float, fewest: float
) -> list[np.ndarray]:
    """Return the unit centroids of near-duplicate clusters in the samples. They are only used to skip comparisons."""
    centroids = []
    for unit_vectors in samples:
        is_similar = unit_vectors @ unit_vectors.T >= threshold
        while (
            members := is_similar[is_similar.sum(axis=1).argmax()].copy()
        ).sum() >= fewest:
            mean = unit_vectors[members].mean(axis=0)
            centroids.append(mean / np.linalg.norm(mean))
            is_similar[:, members] = False
    return centroids


def _assign_regions_and_clusters(
    points: DataFrame, plan: Calibration, centroids: list[np.ndarray], threshold: float
) -> DataFrame:
    """Add ``regions`` (one per division) and ``crowd`` (the first centroid within half the threshold angle, or 0)."""
    min_cluster_cosine = math.cos(math.acos(threshold) / 2) + 1e-9

    def assign_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for group, unit_vectors in (
            item for batch in batches for item in _unit_vectors_by_length(batch)
        ):
            num_vectors, dimensions = unit_vectors.shape
            regions = np.column_stack(
                [
                    _assign_regions(unit_vectors, plan, division)
                    for division in range(plan.divisions)
                ]
            )
            cluster_ids = np.zeros(num_vectors, np.int32)
            for cluster_id, centroid in enumerate(centroids, 1):
                if len(centroid) == dimensions:
                    cluster_ids[
                        (cluster_ids == 0)
                        & (unit_vectors @ centroid >= min_cluster_cosine)
                    ] = cluster_id
            group = group.append_column(
                "regions", list_array(regions.ravel(), [plan.divisions] * num_vectors)
            )
            yield group.append_column("crowd", pa.array(cluster_ids))

    new_columns = {
        "regions": lit(None).cast("array<long>"),
        "crowd": lit(None).cast("int"),
    }
    return points.mapInArrow(assign_batches, points.withColumns(new_columns).schema)


def _explode_to_tiles(points: DataFrame, block_size: int) -> DataFrame:
    """Explode each point to one row per tile, keyed by ``division``, ``region`` and blocks ``low`` and ``high``.

    A region within ``block_size`` is a single tile. In an oversized region, the largest cluster gets dedicated
    blocks, numbered after the regular ones. Those cluster blocks are never paired with each other.
    """
    region_keys = ["division", "region"]
    exploded = points.select("*", posexplode("regions").alias(*region_keys))
    largest_cluster = F.max(when(col("crowd") > 0, struct("count", "crowd")))
    cluster_sizes = exploded.groupBy(*region_keys, "crowd").count()
    region_sizes = cluster_sizes.groupBy(*region_keys).agg(
        F.sum("count").alias("total"), largest_cluster.alias("largest")
    )
    oversized = region_sizes.filter(col("total") > block_size).select(
        *region_keys,
        col("largest.crowd").alias("main"),
        ceil((col("total") - zeroifnull("largest.count")) / block_size).alias(
            "loose_blocks"
        ),
        ceil(zeroifnull("largest.count") / block_size).alias("tight_blocks"),
    )
    joined = skew_join(exploded, oversized, region_keys, "left", row_id="id").fillna(
        {"loose_blocks": 1, "tight_blocks": 0}
    )

    def hash_to_block(num_blocks: Column) -> Column:
        return pmod(xxhash64("id"), num_blocks)

    regular_blocks = col("loose_blocks")
    cluster_blocks = col("tight_blocks")
    in_main_cluster = col("crowd").eqNullSafe(col("main"))
    block = when(
        in_main_cluster, regular_blocks + hash_to_block(cluster_blocks)
    ).otherwise(hash_to_block(regular_blocks))
    num_partners = when(in_main_cluster, regular_blocks).otherwise(
        regular_blocks + cluster_blocks
    )
    paired = joined.filter(num_partners > 0).withColumn(
        "partner", explode(sequence(lit(0), num_partners - 1))
    )
    return paired.select(
        *region_keys,
        *points.drop("regions").columns,
        least(block, "partner").alias("low"),
        greatest(block, "partner").alias("high"),
        (block <= col("partner")).alias("is_low"),
        F.slice("regions", 1, col("division")).alias("earlier"),
    )


def find_colliding_pairs(
    queries: np.ndarray,
    points: np.ndarray,
    window: float,
    min_collisions: int,
    upper_triangle: bool = False,
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield batches of query and point indexes for the pairs that collide on at least ``min_collisions`` lines.

    Both arrays have one row of projections per line. With ``upper_triangle``, a query only matches higher indexes.

    The points in a window are the difference of two prefix bitsets over the sorted projection. They are added to
    bit-sliced counters, 64 points per word, which are initialized to overflow at ``min_collisions``.
    """
    num_points = points.shape[1]
    counter_bits = max(1, min_collisions).bit_length()
    matches = np.full(
        (queries.shape[1], -(-num_points // 64)), -(min_collisions == 0), np.int64
    )
    bit_planes = [
        np.full_like(matches, -(-min_collisions >> bit & 1))
        for bit in range(counter_bits)
    ]
    for query_proj, point_proj in zip(queries, points):
        order = np.argsort(point_proj)
        prefixes = np.zeros((num_points + 1, matches.shape[1]), np.int64)
        prefixes[np.arange(1, num_points + 1), order >> 6] = 1 << (order & 63)
        np.bitwise_or.accumulate(prefixes, out=prefixes)
        window_start, window_end = np.searchsorted(
            point_proj[order], [query_proj - window, query_proj + window]
        )
        carry = prefixes.take(window_end, axis=0) ^ prefixes.take(window_start, axis=0)
        for bit_plane in bit_planes:
            bit_plane ^= carry
            carry &= ~bit_plane
        matches |= carry
    for start in range(0, len(matches), _QUERIES_PER_STRIPE):
        stripe = (
            matches[start : start + _QUERIES_PER_STRIPE].astype("<i8").view(np.uint8)
        )
        query_idx, point_idx = np.nonzero(
            np.unpackbits(stripe, axis=1, count=num_points, bitorder="little").view(
                bool
            )
        )
        mask = (point_idx > query_idx + start) | (not upper_triangle)
        yield query_idx[mask] + start, point_idx[mask]


def _search_tile(
    tile: pa.Table,
    division: int,
    is_self_join: bool,
    plan: Calibration,
    threshold: float,
) -> pa.Table:
    """Return the local component ``root`` and the number of new ``links`` for each linked point in a tile.

    To avoid double counting, a pair is only counted in the first division where both points share a region.
    """
    ids, copies, cluster_ids, is_low = (
        tile[name].to_numpy() for name in ("id", "copies", "crowd", "is_low")
    )
    prev_regions = (
        pc.list_flatten(tile["earlier"]).to_numpy().reshape(len(ids), division)
    )
    matrix, norms = _scale_vectors(tile["content"].combine_chunks())
    projections = (
        _random_directions(matrix.shape[1], plan.lines, seed=0).T @ matrix.T / norms
    )
    low = np.flatnonzero(is_low)
    high = np.flatnonzero(is_low == is_self_join)

    link_counts = np.zeros(len(ids), np.int64)
    roots = np.arange(len(ids))
    candidates = find_colliding_pairs(
        projections[:, low],
        projections[:, high],
        plan.window,
        plan.collisions,
        is_self_join,
    )
    for query_idx, point_idx in candidates:
        left, right = low[query_idx], high[point_idx]
        is_new = (prev_regions[left] != prev_regions[right]).all(axis=1) & (
            (cluster_ids[left] == 0) | (cluster_ids[left] != cluster_ids[right])
        )
        left, right = left[is_new], right[is_new]
        (left_unique, left_inverse), (right_unique, right_inverse) = (
            np.unique(side, return_inverse=True) for side in (left, right)
        )
        is_link = (matrix[left_unique] @ matrix[right_unique].T)[
            left_inverse, right_inverse
        ] / (norms[left] * norms[right]) >= threshold
        if is_link.any():
            left, right = left[is_link], right[is_link]
            np.add.at(
                link_counts,
                np.concatenate([left, right]),
                copies[np.concatenate([right, left])],
            )
            roots = find_local_components(
                np.concatenate([np.arange(len(ids)), left]),
                np.concatenate([roots, right]),
            )[1]
    return pa.table({"id": ids, "root": ids[roots], "links": link_counts}).filter(
        link_counts > 0
    )
