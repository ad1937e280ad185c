"""Tests that each corpus command's output is valid input for the next. All test data is synthetic."""

import random

import pytest

from pricewatch.llm import cli
from pricewatch.llm.chat import ChatCodec
from pricewatch.llm.inverted_index import Bm25, open_index
from pricewatch.llm.queries import BYTE_LEVEL_TOKENIZER, PIECE_MODEL, WORD_TOKENIZER
from tests.llm.corpus import documents, generate_words
from tests.support import assert_same_rows, frame


@pytest.fixture
def stored(tmp_path):
    def write_parquet(name: str, df) -> str:
        df.write.parquet(str(tmp_path / name))
        return str(tmp_path / name)

    return write_parquet


@pytest.fixture
def run(spark, tmp_path):
    def run_command(name: str, input_path: str, *options: str) -> str:
        assert (
            cli.main(
                [
                    name,
                    "--input",
                    input_path,
                    "--output",
                    str(tmp_path / name),
                    *options,
                ]
            )
            == 0
        )
        return str(tmp_path / name)

    return run_command


def test_pipeline_from_documents_to_tokenized_shards(spark, stored, run):
    rng = random.Random(1)
    prose = [
        " ".join([*generate_words(rng, 60), "under the MIT License."])
        for _ in range(10)
    ]
    texts = [*prose, prose[0], *(f"{number} ### $$$ " * 30 for number in range(10))]
    labels_path = stored(
        "labels",
        frame(
            spark, "doc_id long, quality int", [(i, int(i <= 10)) for i in range(20)]
        ),
    )
    benchmark_path = stored(
        "benchmark", frame(spark, "item_id long, text string", [(1, prose[1][:200])])
    )

    path = run(
        "filter-quality",
        stored("docs", documents(spark, texts)),
        "--labels",
        labels_path,
    )
    path = run("decontaminate", run("deduplicate", path), "--benchmark", benchmark_path)
    path = run(
        "count-tokens", run("scan-licenses", path), "--tokenizer", BYTE_LEVEL_TOKENIZER
    )
    path = run(
        "encode", run("shard", path, "--shards", "3"), "--tokenizer", PIECE_MODEL
    )

    rows = spark.read.parquet(path).collect()
    assert sorted(row.doc_id for row in rows) == [0, *range(2, 10)] and {
        row.shard for row in rows
    } == {0, 1, 2}
    assert all(
        row.round_trip
        and row.n_tokens > 60
        and row.license_scan.matches[0].label == "mit"
        for row in rows
    )


def test_collapsed_texts_are_searched_and_written_as_records(spark, stored, run):
    docs_path = run(
        "collapse-runs",
        stored("docs", documents(spark, ["buy " * 50 + "now", "a plain text"])),
    )
    queries_path = stored(
        "asked", frame(spark, "item_id long, text string", [(7, "Plain?")])
    )
    assert spark.read.parquet(
        run("search", run("index", docs_path), "--queries", queries_path)
    ).first()[:3] == (7, 1, 1)
    records_path = run(
        "write-records", docs_path, "--tokenizer", WORD_TOKENIZER, "--end-id", "1"
    )
    shuffled = spark.read.parquet(run("read-records", records_path, "--seed", "3"))
    assert_same_rows(shuffled.drop("ids"), [(0, 0, 3), (1, 3, 4)])


def test_extends_and_shrinks_index_and_audits_records(spark, stored, run, tmp_path):
    docs_path = stored("docs", documents(spark, ["a plain text"]))
    extended_path = str(tmp_path / "grown")
    assert (
        cli.main(
            [
                "index",
                "--input",
                docs_path,
                "--base",
                run("index", docs_path),
                "--output",
                extended_path,
            ]
        )
        == 0
    )
    assert open_index(spark, extended_path).bm25 == Bm25(documents=2, terms=6)
    assert open_index(
        spark, run("shrink-index", extended_path, "--unwanted", docs_path)
    ).bm25 == Bm25(documents=0, terms=0)
    records_path = run(
        "write-records", docs_path, "--tokenizer", WORD_TOKENIZER, "--end-id", "1"
    )
    assert spark.read.parquet(run("audit-records", records_path)).isEmpty()


def test_archives_round_trip(spark, stored, run):
    records = [("urn:1", "a:1", b"one"), ("urn:2", "a:2", b"")]
    records_path = stored(
        "records",
        frame(spark, "record_id string, target_uri string, payload binary", records),
    )
    chunks = spark.read.parquet(
        run("read-archives", run("write-archives", records_path))
    )
    assert sorted(chunks.select("record_id", "target_uri", "data").collect()) == records


def test_groups_near_duplicate_vectors(spark, stored, run):
    vectors = frame(
        spark,
        "vec_id long, embedding array<float>",
        [(1, [1, 0]), (2, [1, 0.1]), (3, [0, 1])],
    )
    groups = spark.read.parquet(run("group-vectors", stored("vectors", vectors)))
    assert_same_rows(groups.select("vec_id", "component_id"), [(1, 1), (2, 1), (3, 3)])


def test_format_chats_applies_loss_mask(spark, stored, run):
    rows = [(1, 0, "user", "hi"), (1, 1, "assistant", "hello")]
    turns_path = stored(
        "turns", frame(spark, "conv_id long, turn int, role string, text string", rows)
    )
    examples = spark.read.parquet(
        run("format-chats", turns_path, "--tokenizer", BYTE_LEVEL_TOKENIZER)
    )
    assert [
        row.loss_text
        for row in ChatCodec(spark, BYTE_LEVEL_TOKENIZER).decode(examples).collect()
    ] == ["hello"]


def test_refuses_to_overwrite_existing_output(spark, stored):
    docs_path = stored("docs", documents(spark, ["a", "a"]))
    assert cli.main(["deduplicate", "--input", docs_path, "--output", docs_path]) == 1
    assert spark.read.parquet(docs_path).count() == 2
