"""Tests that periodic run detection matches a brute-force search over all periods. All texts are synthetic."""

import hashlib
import random
import re
from fractions import Fraction
from itertools import product
from os.path import commonprefix

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from pricewatch.llm import queries
from pricewatch.llm.periodic_runs import (
    RunRule,
    collapse_periodic_runs,
    find_periodic_runs,
    compute_runs,
)
from pricewatch.llm.suffix_tree import SuffixTree
from pricewatch.sources.tables import read_table
from tests.llm.corpus import (
    DOCS_SCHEMA,
    EDGE_CASE_TEXTS,
    documents,
    generate_words,
    with_conflicting_columns,
)
from tests.support import assert_same_rows, frame, get_physical_plan, read_stored_rows


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def find_runs_brute_force(words: list, rule: RunRule = RunRule()) -> list[tuple]:
    """Return all maximal runs, trying periods in ascending order so each run keeps its smallest period."""
    word_ids = np.unique(np.array(words, object), return_inverse=True)[1]
    period_by_span = {}
    for period in range(1, len(words) // rule.min_repeats + 1):
        edges = np.flatnonzero(
            np.diff(
                word_ids[period:] == word_ids[:-period], prepend=False, append=False
            )
        )
        starts = edges[::2]
        lengths = edges[1::2] - edges[::2] + period
        is_long_enough = lengths >= max(rule.min_words, rule.min_repeats * period)
        for span in zip(
            starts[is_long_enough].tolist(), lengths[is_long_enough].tolist()
        ):
            period_by_span.setdefault(span, period)
    return sorted(
        ((*span, period) for span, period in period_by_span.items()),
        key=lambda run: run[::2],
    )


def collapsed(words: list[str], runs: list[tuple]) -> str:
    dropped_positions = {
        pos
        for start, length, period in runs
        for pos in range(start + period, start + length)
    }
    return " ".join(
        word for pos, word in enumerate(words) if pos not in dropped_positions
    )


def expected_audit(doc_id: int, words: list[str]) -> tuple:
    runs = find_runs_brute_force(words)
    top_run = max(runs, key=lambda run: Fraction(*run[1:]), default=None)
    texts = "".join("{},{},{}\n".format(*run) for run in runs), collapsed(words, runs)
    top_run_stats = (
        (*top_run, 1000 * top_run[1] // top_run[2]) if top_run else (None,) * 4
    )
    return (
        doc_id,
        len(runs),
        *top_run_stats,
        *(hashlib.sha256(text.encode()).hexdigest() for text in texts),
    )


def generate_nested_repeats(
    rng: random.Random, vocabulary: list[str], depth: int
) -> list[str]:
    if not depth:
        return rng.choices(vocabulary, k=rng.randint(1, 7))
    return [
        word
        for _ in range(2)
        for word in generate_nested_repeats(rng, vocabulary, depth - 1)
        * rng.randint(1, 4)
    ]


@settings(deadline=None)
@given(st.lists(st.integers(1, 3), min_size=1, max_size=30))
def test_suffix_tree_ranks_and_common_prefix_lengths(symbols):
    tree = SuffixTree(np.array(symbols))
    positions = range(len(symbols) + 1)
    assert np.argsort(tree.ranks).tolist() == sorted(
        positions, key=lambda pos: symbols[pos:]
    )
    pairs = [(i, j) for i, j in product(positions, positions) if i != j]
    expected = [len(commonprefix([symbols[i:], symbols[j:]])) for i, j in pairs]
    assert tree.common_extensions(*np.array(pairs).T).tolist() == expected


def test_all_short_binary_sequences_match_brute_force():
    rule = RunRule(min_words=2, min_repeats=2)
    for words in (
        words for length in range(1, 10) for words in product((0, 1), repeat=length)
    ):
        assert list(
            map(tuple, compute_runs(np.array(words), rule).tolist())
        ) == find_runs_brute_force(words, rule)


@pytest.mark.parametrize("rule", [RunRule(), RunRule(5, 2), RunRule(10, 4)])
def test_nested_and_overlapping_runs(spark, rule):
    rng = random.Random(1)
    texts = [
        generate_nested_repeats(
            rng, generate_words(rng, rng.choice([2, 3, 50])), rng.randint(1, 3)
        )
        for _ in range(200)
    ]
    runs_df = find_periodic_runs(
        documents(spark, [" ".join(words) for words in texts]), rule
    )
    for doc_id, (num_words, runs, text) in runs_df.select(
        "doc_id", "repetition"
    ).collect():
        expected = find_runs_brute_force(texts[doc_id], rule)
        assert (num_words, runs, text) == (
            len(texts[doc_id]),
            expected,
            collapsed(texts[doc_id], expected),
        )


def test_min_words_and_min_repeats_boundaries(spark):
    def make_periodic_text(period: int, length: int) -> str:
        return " ".join(
            ["before", *(f"w{pos % period}" for pos in range(length)), "after"]
        )

    texts = [
        make_periodic_text(1, 23),
        make_periodic_text(1, 24),
        make_periodic_text(8, 23),
        make_periodic_text(8, 24),
        make_periodic_text(9, 26),
        make_periodic_text(9, 27),
        "ha " * 12,
        "ha " * 12,
    ]
    runs_df = find_periodic_runs(documents(spark, texts).coalesce(1)).select(
        "doc_id", "repetition.runs"
    )
    expected_runs = [[], [(1, 24, 1)], [], [(1, 24, 8)], [], [(1, 27, 9)], [], []]
    assert_same_rows(runs_df, enumerate(expected_runs))


def test_sample_documents(spark, data_dir):
    audit_df = queries.audit_periodic_runs(read_table(spark, data_dir, "documents"))
    expected = [
        expected_audit(row["doc_id"], split_words(row["text"]))
        for row in read_stored_rows(data_dir, "documents")
    ]
    assert any(row[1] for row in expected) and "Exchange" not in get_physical_plan(
        audit_df
    )
    assert_same_rows(audit_df, expected)


def test_edge_case_rows_and_ties(spark):
    rows = [
        *enumerate(EDGE_CASE_TEXTS[:-1]),
        (None, "a " * 30 + "b " * 30),
        (7, "x\ty\n" * 15 + "z " * 15 + "Z " * 15),
    ] * 2
    audit_df = queries.audit_periodic_runs(
        with_conflicting_columns(
            frame(spark, DOCS_SCHEMA, rows), "repetition", "runs", "top", "start"
        )
    )
    assert_same_rows(
        audit_df, [expected_audit(doc_id, split_words(text)) for doc_id, text in rows]
    )


def test_finds_run_at_end_of_long_text(spark):
    prefix = " ".join(map(str, range(1_000_000)))
    result = (
        find_periodic_runs(documents(spark, [f"{prefix} {EDGE_CASE_TEXTS[-1]}"]))
        .select("repetition.runs")
        .first()
    )
    assert result.runs == [(1_000_000, 75_000, 5)]


def test_collapse_only_modifies_texts_with_runs(spark):
    docs_df = with_conflicting_columns(
        documents(spark, [None, "two\nlines ", "so " + "very\n" * 40 + "good"]),
        "repetition",
    )
    cleaned_df = collapse_periodic_runs(docs_df)
    assert cleaned_df.columns == docs_df.columns
    assert_same_rows(
        cleaned_df.select("doc_id", "text"),
        enumerate([None, "two\nlines ", "so very good"]),
    )


def test_keep_layout_preserves_paragraphs_and_indentation(spark):
    def collapse_with_layout(text: str) -> str:
        runs = find_runs_brute_force(split_words(text))
        segments = re.findall(r"\s*\S+|\s+", text, re.ASCII)
        dropped_positions = {
            pos
            for start, length, period in runs
            for pos in range(start + period, start + length)
        }
        return "".join(
            segment
            for pos, segment in enumerate(segments)
            if pos not in dropped_positions
        )

    rng = random.Random(5)
    repetitive_text = "Title\n\n  so" + " very" * 40 + " good\r\n"
    sequences = [
        rng.choices("abé", k=5) + rng.choices("abé", k=1 + n % 5) * rng.randint(0, 30)
        for n in range(60)
    ]
    texts = [
        "".join(rng.choice([" ", "\n\n", "\t "]) + word for word in words)[
            rng.randrange(3) :
        ]
        for words in sequences
    ]
    texts = [repetitive_text, *EDGE_CASE_TEXTS[:-1], *texts]
    assert collapse_with_layout(repetitive_text) == "Title\n\n  so very good\r\n"
    cleaned_df = collapse_periodic_runs(documents(spark, texts), keep_layout=True)
    assert_same_rows(
        cleaned_df, enumerate(text and collapse_with_layout(text) for text in texts)
    )
    assert_same_rows(
        collapse_periodic_runs(documents(spark, [""]), keep_layout=True), [(0, "")]
    )


def test_empty_input(spark):
    assert queries.audit_periodic_runs(frame(spark, DOCS_SCHEMA, [])).collect() == []
