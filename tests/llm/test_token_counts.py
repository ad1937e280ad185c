"""Tests that token counts match the reference tokenizer's encoding lengths."""

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from pricewatch.errors import ConfigurationError
from pricewatch.llm import queries
from pricewatch.llm.token_counts import _TokenCounter, count_tokens
from tests.llm.corpus import (
    DOCS_SCHEMA,
    EDGE_CASE_TEXTS,
    documents,
    tokenizer_path,
    with_conflicting_columns,
)
from tests.support import assert_same_rows, frame, get_physical_plan, read_stored_rows

TOKENIZER_PATH = tokenizer_path(queries.BYTE_LEVEL_TOKENIZER)
REFERENCE_TOKENIZER = Tokenizer.from_file(TOKENIZER_PATH)


def count_reference_tokens(text: str | None) -> int:
    return len(REFERENCE_TOKENIZER.encode(text or "", add_special_tokens=False))


@pytest.fixture(scope="module")
def counter():
    return _TokenCounter(REFERENCE_TOKENIZER.to_str(), {})


def test_sample_documents(spark, data_dir):
    counts = [
        (row, count_reference_tokens(row["text"]))
        for row in read_stored_rows(data_dir, "documents")
    ]
    expected = [
        (row["doc_id"], len(row["text"].encode()), count, count > 1024)
        for row, count in counts
    ]
    assert_same_rows(queries.token_counts(spark, data_dir), expected)


@pytest.mark.parametrize("table_size", [0, 1000])
def test_edge_case_rows_match_reference_across_table_sizes_without_shuffle(
    spark, table_size
):
    rows = [*enumerate(EDGE_CASE_TEXTS), (None, "no id"), (4, "a")]
    counts_df = count_tokens(
        with_conflicting_columns(frame(spark, DOCS_SCHEMA, rows), "n_tokens"),
        TOKENIZER_PATH,
        table_size,
    )
    assert_same_rows(
        counts_df.select("doc_id", "n_tokens", "row"),
        [(i, count_reference_tokens(text), "mine") for i, text in rows],
    )
    assert "Exchange" not in get_physical_plan(counts_df)


@settings(max_examples=500, deadline=None)
@given(st.text() | st.text(" \n\t'stdmlrev1.é\x1c\x85😀"))
def test_arbitrary_text_matches_reference(counter, text):
    assert counter.count(text) == count_reference_tokens(text)


def test_character_classes_match_reference(counter):
    for code_points in (range(0xD800), range(0xE000, 0x20000)):
        text = "".join(f"{chr(code_point)}'s " for code_point in code_points)
        assert counter.count(text) == count_reference_tokens(text)


def test_empty_input(spark):
    assert count_tokens(documents(spark, []), TOKENIZER_PATH).collect() == []


def test_rejects_unsupported_tokenizer(spark):
    with pytest.raises(ConfigurationError):
        count_tokens(documents(spark, ["a"]), tokenizer_path("word_bpe_49k.json"))
