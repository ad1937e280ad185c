"""Tests that pruned search returns the same results as exhaustive BM25 scoring. All texts are synthetic."""

import math
import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql.functions import col

from pricewatch.errors import NoInputError
from pricewatch.llm import queries, queries_sql
from pricewatch.llm.inverted_index import (
    DOCUMENTS_TERM,
    Bm25,
    build_index,
    compress,
    decompress,
    extend_index,
    open_index,
    shrink_index,
)
from pricewatch.llm.lexical_search import ShardSearcher, TopDocuments, search
from pricewatch.runtime.session import settings
from tests.llm.corpus import (
    DOCS_SCHEMA,
    EDGE_CASE_TEXTS,
    documents,
    generate_words,
    with_conflicting_columns,
)
from tests.support import assert_same_rows, frame, run_sql, read_stored_rows

ITEMS_SCHEMA = "item_id long, text string"


def terms(text: str | None) -> list[bytes]:
    return re.findall(rb"[0-9a-z\x80-\xff]+", (text or "").encode().lower())


def score_all(
    docs: list[tuple], items: list[tuple], k: int, k1: int = 20, b: int = 50
) -> list[tuple]:
    term_freqs = [
        (doc_id, Counter(terms(text)))
        for doc_id, text in docs
        if doc_id is not None and terms(text)
    ]
    num_docs = len(term_freqs)
    total_length = sum(tf.total() for _, tf in term_freqs)
    doc_freqs = Counter(term for _, tf in term_freqs for term in tf)
    terms_by_item = defaultdict(set)
    for item_id, text in items:
        terms_by_item[item_id].update(terms(text))

    def compute_score(tf: Counter, query_terms: set) -> int:
        norm = 100 - b + b * tf.total() * num_docs // total_length
        weights = {
            term: math.floor(
                1000 * math.log((2 * num_docs + 2) / (2 * doc_freqs[term] + 1))
            )
            for term in query_terms & {*tf}
        }
        return sum(
            weight * (10**9 * tf[term] // (1000 * tf[term] + k1 * norm))
            for term, weight in weights.items()
        )

    ranked = {
        item: sorted((-compute_score(tf, query_terms), i) for i, tf in term_freqs)[:k]
        for item, query_terms in terms_by_item.items()
    }
    return [
        (item, rank, i, -neg_score)
        for item, top_k in ranked.items()
        for rank, (neg_score, i) in enumerate(top_k, 1)
        if neg_score
    ]


def generate_skewed_texts(
    rng: random.Random, vocabulary: list[str], count: int, max_words: int
) -> list[str]:
    weights = [1 / rank for rank in range(1, len(vocabulary) + 1)]
    return [
        " ".join(rng.choices(vocabulary, weights, k=rng.randint(1, max_words)))
        for _ in range(count)
    ]


@given(st.lists(st.integers(0, 2**31 - 1), min_size=1))
def test_compression_round_trip(values):
    assert decompress(compress(np.array(values, np.int32))[0]).tolist() == values


@given(
    st.lists(st.tuples(st.integers(1, 10**4), st.integers(0, 10**6)), min_size=1),
    st.tuples(st.integers(0, 10**6), st.integers(1, 10**6)),
    st.integers(0, 50),
    st.integers(0, 100),
)
def test_shard_impact_upper_bounds_hold_for_any_corpus(
    postings, other_doc_stats, k1, b
):
    frequencies, other_term_counts = np.array(postings).T
    lengths, (num_other_docs, other_doc_length) = (
        frequencies + other_term_counts,
        other_doc_stats,
    )
    bm25 = Bm25(
        len(lengths) + num_other_docs,
        int(lengths.sum()) + num_other_docs * other_doc_length,
        k1,
        b,
    )
    bounds = bm25.impact_bounds(
        bm25.impacts(frequencies, bm25.norms_within(lengths)), lengths
    )
    slack = bounds - bm25.impacts(frequencies, bm25.length_norms(lengths))
    assert slack.min() >= 0 and (num_other_docs or slack.max() <= 2)


def test_extended_index_matches_full_corpus_scores(spark, tmp_path):
    rng = random.Random(3)
    paths = [str(tmp_path / name) for name in "abc"]
    vocabulary = generate_words(rng, 200)
    # The second batch increases the mean document length about 20x.
    docs = list(
        enumerate(
            generate_skewed_texts(rng, vocabulary, 1500, 8)
            + generate_skewed_texts(rng, vocabulary, 700, 500)
        )
    )
    docs = [*docs, docs[0]]
    items = list(enumerate(generate_skewed_texts(rng, vocabulary, 20, 6)))
    base_index = build_index(
        frame(spark, DOCS_SCHEMA, docs[:1500]).coalesce(1), paths[0], 12, 75
    )
    extend_index(paths[0], frame(spark, DOCS_SCHEMA, []), paths[1])
    extended_index = extend_index(
        paths[1], frame(spark, DOCS_SCHEMA, docs[1500:]).coalesce(1), paths[2]
    )
    assert_same_rows(
        search(extended_index, frame(spark, ITEMS_SCHEMA, items), 5),
        score_all(docs, items, 5, 12, 75),
    )
    assert open_index(spark, paths[0]).bm25 == base_index.bm25 and {
        *base_index.lists.inputFiles()
    } < {*extended_index.lists.inputFiles()}


def test_shrunk_index_excludes_deleted_documents_from_scoring(spark, tmp_path):
    def make_ids_df(*values):
        return frame(
            spark, "doc_id long, shard string", [(value, "mine") for value in values]
        )

    rng = random.Random(4)
    paths = [str(tmp_path / f"índice {name}") for name in "abcde"]
    vocabulary = generate_words(rng, 200)
    docs = [
        *enumerate(generate_skewed_texts(rng, vocabulary, 900, 60)),
        (900, "solitary"),
        (700, "again"),
    ]
    items = list(
        enumerate([*generate_skewed_texts(rng, vocabulary, 20, 6), "solitary again"])
    )
    base_index = build_index(
        frame(spark, DOCS_SCHEMA, docs).repartitionByRange(3, "doc_id"),
        paths[0],
        shard_postings=1,
    )
    deleted_ids = [*range(680, 901, 2), 700, None, -5]
    shrunk_index = shrink_index(paths[0], make_ids_df(*deleted_ids), paths[1])
    assert (
        len({*base_index.lists.inputFiles()} & {*shrunk_index.lists.inputFiles()}) == 2
    )
    assert shrink_index(paths[1], make_ids_df(), paths[2]).bm25 == shrunk_index.bm25

    extended_index = extend_index(
        paths[2], frame(spark, DOCS_SCHEMA, docs[700:701]), paths[3]
    )
    remaining_docs = [doc for doc in docs if doc[0] not in deleted_ids] + docs[700:701]
    assert_same_rows(
        search(extended_index, frame(spark, ITEMS_SCHEMA, items), 9),
        score_all(remaining_docs, items, 9),
    )
    empty_index = shrink_index(paths[3], make_ids_df(*range(901)), paths[4])
    assert (
        empty_index.bm25 == Bm25(0, 0)
        and empty_index.lists.isEmpty()
        and open_index(spark, paths[0]).bm25 == base_index.bm25
    )


def test_sample_documents(spark, data_dir):
    results_df = queries.benchmark_search(spark, data_dir)
    docs, items = (
        [(*row.values(),)[:2] for row in read_stored_rows(data_dir, name)]
        for name in ("documents", "benchmark")
    )
    assert results_df.dtypes == [
        ("item_id", "bigint"),
        ("rank", "int"),
        ("doc_id", "bigint"),
        ("score", "bigint"),
    ]
    assert_same_rows(results_df, score_all(docs, items, 50))
    assert_same_rows(results_df, run_sql(data_dir, queries_sql.BENCHMARK_SEARCH)[1])


@pytest.mark.parametrize(
    "shard_postings, k, k1, b",
    [(1 << 21, 3, 12, 75), (5000, 20, 20, 50), (1 << 21, 5, 0, 100)],
)
def test_matches_exhaustive_scoring_with_sharding_batching_and_ties(
    spark, tmp_path, no_broadcast, shard_postings, k, k1, b
):
    rng = random.Random(k)
    vocabulary = generate_words(rng, 400)
    texts = generate_skewed_texts(rng, vocabulary, 2000, 60)
    texts += texts[:1] * 1000
    docs = list(
        zip(rng.sample(range(-5000, 5000), len(texts)), rng.sample(texts, len(texts)))
    )
    items = list(enumerate([texts[0], *generate_skewed_texts(rng, vocabulary, 25, 12)]))
    with settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "37"}):
        build_index(
            frame(spark, DOCS_SCHEMA, docs).coalesce(2),
            str(tmp_path),
            k1,
            b,
            shard_postings,
        )
        results_df = search(
            open_index(spark, str(tmp_path)),
            frame(spark, ITEMS_SCHEMA, items),
            k,
            batch_terms=60,
        )
    assert_same_rows(results_df, score_all(docs, items, k, k1, b))


def test_most_blocks_of_common_terms_are_never_decompressed(spark, tmp_path):
    texts = [
        f"the of and {'rare' if i < 20 or i == 9000 else 'other'}"
        for i in range(20_000)
    ]
    postings_df, bm25 = build_index(documents(spark, texts).coalesce(1), str(tmp_path))
    query_postings_df = postings_df.filter(
        col("term").isin(DOCUMENTS_TERM, "the", "of", "rare")
    ).orderBy("term")
    (shard,) = (
        query_postings_df.withColumn("weight", bm25.weight(col("df")) + 1)
        .toArrow()
        .combine_chunks()
        .to_batches()
    )
    searcher = ShardSearcher(shard, bm25)
    top_docs = TopDocuments(10)
    searcher.search(np.arange(1, 4), top_docs)
    assert (
        top_docs.doc_ids.tolist() == list(range(10))
        and searcher.is_decompressed.mean() < 0.02
    )


def test_edge_case_documents_and_queries(spark, tmp_path):
    docs = [
        *enumerate(EDGE_CASE_TEXTS),
        (None, "no id"),
        (20, "Twice"),
        (20, "twice"),
        (21, "É a_b"),
        (22, "é " * 10**6),
    ]
    items = [
        *enumerate(EDGE_CASE_TEXTS),
        (None, "TWICE"),
        (30, "é"),
        (30, "b id"),
        (31, "unknown"),
    ]
    index = build_index(
        with_conflicting_columns(
            frame(spark, DOCS_SCHEMA, docs), "term", "shard", "score"
        ),
        str(tmp_path),
    )
    results_df = search(
        index,
        with_conflicting_columns(
            frame(spark, ITEMS_SCHEMA, items), "term", "batch", "doc_id"
        ),
    )
    assert_same_rows(results_df, score_all(docs, items, 50))


@pytest.mark.parametrize(
    "texts, items", [([], [(1, "a")]), ([None, "?"], [(1, "a")]), (["a"], [])]
)
def test_empty_index_or_query_set_returns_no_results(spark, tmp_path, texts, items):
    assert (
        search(
            build_index(documents(spark, texts), str(tmp_path)),
            frame(spark, ITEMS_SCHEMA, items),
        ).collect()
        == []
    )


def test_rejects_incomplete_index(spark, tmp_path):
    with pytest.raises(NoInputError):
        open_index(spark, str(tmp_path))
