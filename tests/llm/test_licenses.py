"""Tests that the rare-word index finds the same matches as a brute-force scan. The license notices are synthetic."""

import random
import re

import pytest

from pricewatch.llm import queries
from pricewatch.llm.licenses import NOTICES, WORD, Notice, compute_idf, scan_licenses
from tests.llm.corpus import (
    DOCS_SCHEMA,
    EDGE_CASE_TEXTS,
    documents,
    with_conflicting_columns,
)
from tests.support import assert_same_rows, frame, get_physical_plan, read_stored_rows

PHRASES = {
    "under the mit license": "mit",
    "apache license version 2": "apache-2",
    "cc by nc": "cc-by-nc",
}


def brute_force(doc_id: int, text: str | None) -> tuple:
    words = re.findall(WORD, (text or "").encode().lower().decode())
    hits = [
        (pos, label)
        for phrase, label in PHRASES.items()
        for pos in range(len(words))
        if words[pos : pos + phrase.count(" ") + 1] == phrase.split()
    ]
    positions = [pos for pos, _ in hits]
    labels = ",".join(sorted({label for _, label in hits}))
    return (
        doc_id,
        len(words),
        len(hits),
        min(positions, default=None),
        max(positions, default=None),
        labels,
    )


def matches(spark, texts: list[str], *scan_args) -> list[list]:
    return [
        row.license_scan.matches
        for row in sorted(scan_licenses(documents(spark, texts), *scan_args).collect())
    ]


def test_sample_documents(spark, data_dir):
    actual = queries.license_scan(spark, data_dir).collect()
    expected = [
        brute_force(row["doc_id"], row["text"])
        for row in read_stored_rows(data_dir, "documents")
    ]
    assert_same_rows([row[:6] for row in actual], expected)
    assert {"gpl-3", "all-rights-reserved", "mit"} <= {row.labels for row in actual}
    assert all(0 < row.score <= 1 if row.labels else row.score == 0 for row in actual)


def test_edge_case_rows_and_random_license_fragments(spark, tmp_path):
    rng = random.Random(2)
    fragments = [
        "under the",
        "MIT",
        "mit license",
        "Apache-License",
        "version\n2",
        "cc",
        "BY_NC",
    ]
    texts = [
        *EDGE_CASE_TEXTS,
        "cc by nc " * 3000,
        "écc by nc",
        "cc by",
        "under the MİT license",
    ]
    texts += [
        " ".join(rng.choices(fragments, k=rng.randint(1, 40))) for _ in range(200)
    ]
    rows = [*enumerate(texts), (None, "CC BY-NC"), (4, "a")]
    frame(spark, DOCS_SCHEMA, rows).write.parquet(str(tmp_path / "documents.parquet"))
    scanned_df = queries.license_scan(spark, str(tmp_path)).drop("labels", "score")
    assert_same_rows(scanned_df, [brute_force(*row) for row in rows])


def test_every_notice_fully_matches_its_own_text(spark):
    matches_by_doc = matches(
        spark, [f"some words. {notice.wording}" for notice in NOTICES]
    )
    assert all(
        (i, 1.0) in [(match.notice, match.score) for match in row]
        for i, row in enumerate(matches_by_doc)
    )


def test_detects_spdx_tags_and_short_names(spark):
    labels_by_tag = {
        "BSD-3-Clause": {"bsd"},
        "MPL-2.0": {"mpl-2"},
        "ISC": {"isc"},
        "MIT OR Apache-2.0": {"mit", "apache-2"},
    }
    labels_by_text = {
        f"// SPDX-License-Identifier: {tag}": labels
        for tag, labels in labels_by_tag.items()
    }
    labels_by_text |= {
        "MIT License Copyright (c) 2020": {"mit"},
        "CC BY 3.0": {"cc-by"},
        "GPLv3": {"gpl-3"},
    }
    assert [
        {match.label for match in row} for row in matches(spark, list(labels_by_text))
    ] == list(labels_by_text.values())


def test_key_phrases_are_required_and_other_words_only_affect_score(spark):
    notice = Notice(
        "own", "anyone may {copy this work} as they like, {without any fee}"
    )
    exact, extra_words, phrases_only, gap_too_large, missing_phrase = matches(
        spark,
        [
            "Anyone may copy this work as they like, without any fee",
            "anyone may copy this work as they or their friends like, without any fee",
            "copy this work without any fee",
            "anyone may copy this work as they like a b c d e without any fee",
            "anyone may copy this work as they like, for a fee",
        ],
        [notice],
    )
    assert [(row[0].start, row[0].score) for row in (exact, extra_words)] == [
        (2, 1.0),
        (2, 1.0),
    ]
    assert phrases_only[0].start == 0 and 0.4 < phrases_only[0].score < 0.6
    assert gap_too_large == missing_phrase == []


def test_idf_uses_document_frequency(spark):
    idf = compute_idf(documents(spark, ["a a a b", "a", None]), ["a", "b", "c"])
    assert idf["a"] < idf["b"] < idf["c"]


def test_scan_preserves_columns_without_python_udf_or_shuffle(spark):
    docs_df = with_conflicting_columns(
        spark.range(1).selectExpr("id AS doc_id", "concat('cc by nc ', id) AS text"),
        "scan",
    )
    scanned_df = scan_licenses(docs_df.withColumn("license_scan", docs_df.text))
    assert (
        scanned_df.columns == [*docs_df.columns, "license_scan"]
        and scanned_df.first().license_scan.n_words == 4
    )
    assert not re.search("Python|Arrow|Exchange", get_physical_plan(scanned_df))


def test_empty_input(spark):
    assert matches(spark, []) == []


def test_rejects_notice_without_key_phrase(spark):
    with pytest.raises(ValueError):
        matches(spark, [], [Notice("vague", "no braces")])
