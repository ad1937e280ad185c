"""Tests that the grouped prefix join finds the same pairs and connected components as brute-force comparison."""

import random
from fractions import Fraction
from itertools import combinations

import pytest

from pricewatch.llm import jaccard, queries, queries_sql
from pricewatch.runtime.scratch import materialize
from pricewatch.runtime.session import settings
from tests.llm.corpus import (
    DOCS_SCHEMA,
    EDGE_CASE_TEXTS,
    documents,
    generate_words,
    find_connected_components,
    with_conflicting_columns,
)
from tests.support import assert_same_rows, collect_plan_metrics, frame, run_sql


def shingles(text: str | None, width: int) -> frozenset:
    words = (text or "").encode().lower().split()
    return frozenset(
        tuple(words[start : start + width])
        for start in range(max(bool(words), len(words) - width + 1))
    )


def find_similar_pairs(shingle_sets: dict, threshold: float) -> dict:
    non_empty = [
        (i, shingle_set) for i, shingle_set in shingle_sets.items() if shingle_set
    ]
    similarities = {
        (i, j): Fraction(len(a & b), len(a | b))
        for (i, a), (j, b) in combinations(non_empty, 2)
    }
    return {
        pair: float(value)
        for pair, value in similarities.items()
        if value >= Fraction(str(threshold))
    }


def generate_near_duplicates(seed: int) -> list[str]:
    """Generate clusters of texts by editing earlier ones, so similarities fall on both sides of the threshold."""
    rng = random.Random(seed)
    vocabulary = generate_words(rng, 300)
    texts = [
        vocabulary[:12] + rng.choices(vocabulary, k=rng.randint(0, 90))
        for _ in range(25)
    ]
    for _ in range(300):
        words = list(rng.choice(texts))
        for _ in range(rng.randint(0, 3)):
            pos = rng.randrange(len(words) + 1)
            words[pos : pos + rng.randint(0, 2)] = rng.choices(
                vocabulary, k=rng.randint(0, 2)
            )
        texts.append(words)
    rng.shuffle(texts)
    return [" ".join(words) for words in texts]


def test_sample_documents_match_sql_reference(spark, data_dir):
    columns, expected = run_sql(data_dir, queries_sql.SHINGLE_DUPLICATES)
    result = queries.shingle_duplicates(spark, data_dir)
    assert result.columns == columns
    assert_same_rows(result, expected)


@pytest.mark.parametrize(
    "width, threshold, broadcast_limit", [(5, 0.8, "10m"), (2, 0.55, "1")]
)
def test_components_of_near_duplicates_and_edge_case_texts(
    spark, width, threshold, broadcast_limit
):
    at_threshold = [
        "a b c d e f g h",
        "a b c d e f g h i",
        "k l m n o p q",
        "k l m n o p q r",
    ]
    texts = [
        *generate_near_duplicates(width),
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        *at_threshold,
        "x  Y\tz",
        "X y z",
        "É",
        "é",
    ]
    shingle_sets = {i: shingles(text, width) for i, text in enumerate(texts)}
    component_ids = find_connected_components(
        shingle_sets, find_similar_pairs(shingle_sets, threshold)
    )
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": broadcast_limit}):
        result = jaccard.near_duplicate_components(
            documents(spark, texts), width, threshold
        )
    assert_same_rows(
        result, [(i, len(shingle_sets[i]), component_ids[i]) for i in shingle_sets]
    )


def test_similar_pairs_match_brute_force_for_distinct_shingle_sets(spark):
    texts = generate_near_duplicates(9)
    first_ids = {shingles(text, 5): i for i, text in reversed(list(enumerate(texts)))}
    expected_pairs = find_similar_pairs(
        dict(sorted((i, shingle_set) for shingle_set, i in first_ids.items())), 0.8
    )
    pairs, duplicates = jaccard.similar_pairs(documents(spark, texts))
    assert_same_rows(
        pairs, [(*pair, similarity) for pair, similarity in expected_pairs.items()]
    )
    canonical_ids = dict(duplicates.collect())
    assert all(
        canonical_ids.get(i, i) == first_ids[shingles(text, 5)]
        for i, text in enumerate(texts)
    )


def test_large_near_duplicate_cluster_avoids_all_pairs_comparison(spark, monkeypatch):
    rng = random.Random(4)
    original_verify = jaccard._verified
    pair_counts = []
    base = generate_words(rng, 300)
    edit_positions = [rng.randrange(300) for _ in range(1500)]
    texts = [
        " ".join([*base[:pos], f"edit{number}", *base[pos + 1 :]])
        for number, pos in enumerate(edit_positions)
    ]

    def verify_spy(pairs, *args):
        pair_counts.append(pairs.distinct().count())
        return original_verify(pairs, *args)

    monkeypatch.setattr(jaccard, "_verified", verify_spy)
    assert {
        row.component_id
        for row in jaccard.near_duplicate_components(documents(spark, texts)).collect()
    } == {0}
    assert sum(pair_counts) < 5 * len(texts)


def test_multiple_passes_over_sparse_cluster_match_brute_force(spark, monkeypatch):
    rng = random.Random(6)
    original_fn = jaccard._meetings
    calls = []
    base = generate_words(rng, 40)
    texts = [" ".join(rng.sample(base, 31)) for _ in range(500)]
    monkeypatch.setattr(
        jaccard, "_meetings", lambda *args: calls.append(args) or original_fn(*args)
    )
    shingle_sets = {i: shingles(text, 1) for i, text in enumerate(texts)}
    component_ids = find_connected_components(
        shingle_sets, find_similar_pairs(shingle_sets, 0.8)
    )
    assert_same_rows(
        jaccard.near_duplicate_components(documents(spark, texts), 1),
        [(i, 31, component_ids[i]) for i in shingle_sets],
    )
    assert len(calls) > 1 and 1 < len(set(component_ids.values())) < 450


def test_bitmap_filter_prunes_most_shared_block_pairs_without_changing_components(
    spark, monkeypatch
):
    rng = random.Random(8)
    original_filter = jaccard._with_close_bitmaps
    pair_counts = []
    blocks = [" ".join(generate_words(rng, rng.randint(22, 29))) for _ in range(24)]
    # Set sizes fall on both sides of 256 words, which exercises two bitmap lengths.
    texts = [" ".join(rng.sample(blocks, 10)) for _ in range(400)]

    def filter_spy(pairs, *args):
        filtered_pairs = original_filter(pairs, *args)
        pair_counts.extend([pairs.distinct().count(), filtered_pairs.count()])
        return filtered_pairs

    monkeypatch.setattr(jaccard, "_with_close_bitmaps", filter_spy)
    shingle_sets = {i: shingles(text, 1) for i, text in enumerate(texts)}
    component_ids = find_connected_components(
        shingle_sets, find_similar_pairs(shingle_sets, 0.8)
    )
    result = jaccard.near_duplicate_components(documents(spark, texts), 1)
    assert_same_rows(
        result, [(i, len(shingle_sets[i]), component_ids[i]) for i in shingle_sets]
    )
    assert (
        len(set(component_ids.values())) < len(texts)
        and pair_counts[1] < 0.05 * pair_counts[0]
    )


def test_drop_near_duplicates_keeps_one_row_per_component_and_preserves_columns(spark):
    text = "one two three four five six"
    unrelated_text = "an unrelated and rather longer run of words"
    rows = [
        (5, text),
        (3, text),
        (3, text),
        (7, None),
        (8, None),
        (None, text),
        (None, text),
        (9, "a"),
        (9, unrelated_text),
    ]
    docs = with_conflicting_columns(
        frame(spark, DOCS_SCHEMA, rows), "place", "component_id", "may_link", "size"
    )
    deduplicated = jaccard.drop_near_duplicates(docs)
    assert deduplicated.columns == docs.columns
    expected = [
        (3, text),
        (7, None),
        (8, None),
        (None, text),
        (None, text),
        (9, unrelated_text),
    ]
    assert_same_rows(deduplicated.select("doc_id", "text"), expected)


def test_drop_near_duplicates_shuffles_only_candidate_texts(spark, no_broadcast):
    rng = random.Random(9)
    texts = [" ".join(generate_words(rng, 300)) for _ in range(300)]
    docs = materialize(
        frame(spark, DOCS_SCHEMA, [*enumerate(texts + texts[:3]), (7, "shorter")])
    )
    deduplicated = jaccard.drop_near_duplicates(docs)
    assert sum(
        collect_plan_metrics(deduplicated, "Exchange", "shuffleBytesWritten")
    ) < 0.05 * sum(map(len, texts))
    assert_same_rows(deduplicated, enumerate(texts))
