"""Tests that each pipeline stage is applied and that the remaining documents are encoded."""

import pytest
from pyspark.sql.functions import col

import corpus_pipeline
from pricewatch.llm import queries
from pricewatch.runtime.scratch import materialize
from pricewatch.sources.tables import read_table
from tests.llm.corpus import EDGE_CASE_TEXTS, with_conflicting_columns
from tests.support import assert_same_rows, frame, read_stored_rows


def test_removes_low_quality_duplicate_and_contaminated_documents(spark, data_dir):
    text_by_id = {
        row["doc_id"]: row["text"] for row in read_stored_rows(data_dir, "documents")
    }
    benchmark_items = [row["text"] for row in read_stored_rows(data_dir, "benchmark")]
    rejected_ids = {
        row.doc_id
        for row in queries.quality_scores(spark, data_dir).collect()
        if not row.predicted
    }
    round_trip_by_id = dict(
        corpus_pipeline.run(spark, data_dir).select("doc_id", "round_trip").collect()
    )
    retained_texts = [text_by_id[doc_id] for doc_id in round_trip_by_id]
    assert (
        all(round_trip_by_id.values())
        and rejected_ids
        and rejected_ids.isdisjoint(round_trip_by_id)
    )
    assert len(set(retained_texts)) == len(retained_texts) > 0.6 * len(text_by_id)
    assert not any(item in text for item in benchmark_items for text in retained_texts)


@pytest.mark.parametrize(
    "rows",
    [[], [*enumerate(EDGE_CASE_TEXTS), (None, "no id")] * 2],
    ids=["none", "odd"],
)
@pytest.mark.parametrize("name, stage", corpus_pipeline.STAGES)
def test_every_stage_handles_edge_case_rows_and_empty_input(
    spark, data_dir, name, stage, rows
):
    docs_df = frame(spark, read_table(spark, data_dir, "documents").schema, rows)
    docs_df = materialize(with_conflicting_columns(docs_df, "score", "size"))
    result_df = materialize(stage(spark, docs_df, data_dir))
    if name == "sentencepiece":
        assert result_df.filter(col("round_trip")).count() == len(rows)
        return
    expected = rows
    if name == "quality":
        scored_rows = docs_df.select(
            "doc_id", "text", queries.train_quality_model(spark, data_dir).score()
        ).collect()
        expected = [
            (doc_id, text) for doc_id, text, score in scored_rows if score >= 0.5
        ]
    elif name == "near_duplicates":
        expected = [
            *{row for row in rows if row[0] is not None},
            *(row for row in rows if row[0] is None),
        ]
    assert result_df.schema == docs_df.schema
    assert_same_rows(result_df.select("doc_id", "text"), expected)
