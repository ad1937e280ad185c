"""Tests for WARC round trips, bounded chunk sizes and format compliance. All pages are synthetic."""

import gzip
import hashlib
import random
import tracemalloc
from itertools import groupby

import pyarrow as pa
import pytest
from pyspark.sql.functions import lit, substring

from pricewatch.errors import NoInputError
from pricewatch.llm import queries, queries_sql, warc
from pricewatch.operators import bloom
from pricewatch.runtime.scratch import materialize
from tests.llm.corpus import EDGE_CASE_TEXTS, with_conflicting_columns
from tests.support import (
    assert_same_rows,
    collect_plan_metrics,
    frame,
    run_sql,
    read_stored_rows,
)

PAGES_SCHEMA = "page_id long, url string, html string"
RECORDS_SCHEMA = "record_id string, target_uri string, payload binary"
EXTERNAL_WARC = (
    b"WARC/1.0\r\nWARC-Type: warcinfo\r\nWARC-Record-ID: <urn:a>\r\nContent-Length: 4\r\n\r\ninfo\r\n\r\n"
    b"WARC/1.0\r\nwarc-type: response\r\nWARC-Record-ID: <urn:b>\r\nContent-Type: application/http\r\n"
    b"Content-Length: 23\r\n\r\nHTTP/1.1 200 OK\r\n\r\nbody\r\n\r\n"
)


def make_warc_record(record_number: int, warc_type: str, block: bytes) -> bytes:
    return (
        (
            f"WARC/1.0\r\nWARC-Type: {warc_type}\r\nWARC-Record-ID: <urn:{record_number}>\r\nWARC-Date: 2020-01-0{record_number}T00:00:00Z\r\n"
            f"WARC-IP-Address: 192.0.2.1\r\nContent-Type: application/http\r\nContent-Length: {len(block)}\r\n\r\n"
        ).encode()
        + block
        + b"\r\n\r\n"
    )


CRAWL_RECORDS = [
    make_warc_record(1, "request", b"GET / HTTP/1.1\r\nHost: a.example\r\n\r\n"),
    make_warc_record(
        2,
        "response",
        b"HTTP/1.1 404 Gone Away\r\nContent-Type: text/plain\r\n\r\nno such page",
    ),
    make_warc_record(
        3,
        "response",
        b"HTTP/2 200\r\nContent-Type: image/png\r\nContent-Encoding: br\r\n\r\n\x00\xff\r\n\r\n!",
    ),
]


def read_crawl(spark, tmp_path, content: bytes = b"".join(CRAWL_RECORDS)):
    (tmp_path / "in").mkdir()
    (tmp_path / "in" / "crawl.warc").write_bytes(content)
    return warc.read_archives(
        warc.list_archives(spark, str(tmp_path / "in")), chunk_bytes=4
    )


def assert_query_matches_sql(spark, data_dir: str) -> None:
    columns, expected = run_sql(data_dir, queries_sql.WARC_ROUND_TRIP)
    actual = queries.warc_round_trip(spark, data_dir)
    assert actual.columns == columns
    assert_same_rows(actual := actual.collect(), expected)

    payloads = {
        row["page_id"]: (row["html"] or "").encode()
        for row in read_stored_rows(data_dir, "pages")
    }
    max_id_by_payload = {
        payloads[page_id]: page_id
        for page_id in sorted(payloads)
        if len(payloads[page_id]) >= 1000
    }
    for page_id, *metadata, _ in actual:
        original_id = max_id_by_payload.get(payload := payloads.pop(page_id), page_id)
        type_fields = (
            ["response", None] if original_id == page_id else ["revisit", original_id]
        )
        assert metadata == [
            len(payload),
            hashlib.sha1(payload).hexdigest(),
            *type_fields,
        ]
    assert not payloads


def test_round_trip_matches_sql_on_sample_pages(spark, data_dir):
    assert_query_matches_sql(spark, data_dir)


@pytest.mark.parametrize("copies", [0, 3])
def test_round_trip_matches_sql_on_edge_cases_and_empty_input(
    spark, tmp_path, no_broadcast, copies
):
    contents = [
        *EDGE_CASE_TEXTS,
        "x" * 999,
        "x" * 1000,
        "é" * 500,
        EXTERNAL_WARC.decode(),
    ] * copies
    urls = [None, "", "https://a.example/é x\r\nWARC-Type: revisit\r\n\r\n"]
    pages_df = frame(
        spark,
        PAGES_SCHEMA,
        [(i - 5, urls[i % 3], html) for i, html in enumerate(contents)],
    )
    with_conflicting_columns(pages_df, "payload", "record_id").write.parquet(
        str(tmp_path / "pages.parquet")
    )
    assert_query_matches_sql(spark, str(tmp_path))


def test_shuffled_chunks_round_trip_with_running_digests(spark, tmp_path):
    payloads = {
        f"urn:{size}": random.Random(size).randbytes(size)
        for size in (0, 1, 999, 1000, 1001, 50_000)
    }
    chunks_df = warc.chunk_records(
        frame(spark, RECORDS_SCHEMA, [(i, None, data) for i, data in payloads.items()]),
        1000,
    )
    manifest_df = warc.write_archives(
        warc.sort_chunks_by_record(chunks_df.repartition(7)),
        str(tmp_path),
        archive_bytes=1,
    )
    assert [row.records for row in manifest_df.collect()] == [1] * len(payloads)
    reloaded_df = warc.read_archives(
        warc.list_archives(spark, str(tmp_path)), 700
    ).orderBy("record_id", "chunk_no")
    actual = {}
    for record_id, rows in groupby(reloaded_df.collect(), lambda row: row.record_id):
        for row in rows:
            actual[record_id] = actual.get(record_id, b"") + row.data
            assert (
                len(row.data) <= 700
                and row.running_digest == hashlib.sha1(actual[record_id]).hexdigest()
            )
            assert row.is_last == (row.running_digest == row.payload_digest)
    assert actual == payloads


def test_revisit_references_original_and_omits_payload(spark, tmp_path):
    records_df = frame(
        spark,
        RECORDS_SCHEMA,
        [("urn:1", "a:1", b"same"), ("urn:2", "a:2", b"same"), (None, None, None)],
    )
    warc.write_archives(
        warc.chunk_records(warc.mark_revisits(records_df, lit(0), min_bytes=4)),
        str(tmp_path),
    )
    content = b"".join(
        gzip.decompress(path.read_bytes()) for path in tmp_path.glob("*.warc.gz")
    )
    assert (
        content.count(b"WARC/1.1\r\n") == 3
        and content.count(b"\r\n\r\nsame\r\n\r\n") == 1
    )
    assert (
        b"WARC-Refers-To: <urn:2>\r\n" in content
        and b"WARC-Record-ID: <urn:uuid:" in content
    )


def test_mark_revisits_avoids_shuffling_payloads_with_many_duplicates(
    spark, no_broadcast, monkeypatch
):
    # Shrink the Bloom filter so that false positives flag some originals as revisit candidates.
    monkeypatch.setattr(bloom, "_WORDS", 100)
    rows = [
        (f"urn:{n:04d}", None, random.Random(n // 2).randbytes(10_000))
        for n in [*range(1000), 0, 1]
    ]
    marked_df = warc.mark_revisits(
        materialize(frame(spark, RECORDS_SCHEMA, rows)), lit(0)
    )
    assert sum(
        collect_plan_metrics(marked_df, "Exchange", "shuffleBytesWritten")
    ) < 0.02 * 10_000 * len(rows)
    numbered_rows = [
        (int(record_id[4:]), record_id, payload) for record_id, _, payload in rows
    ]
    expected = [
        (urn, payload, None) if n % 2 else (urn, None, f"urn:{n + 1:04d}")
        for n, urn, payload in numbered_rows
    ]
    assert_same_rows(marked_df.select("record_id", "payload", "refers_to"), expected)


@pytest.mark.parametrize("pack", [gzip.compress, bytes], ids=["gzip", "plain"])
def test_corrupt_record_does_not_affect_other_records(pack):
    bodies = [bytes(range(256)) * 600 * (n % 2) for n in range(5)]
    records = [
        pack(make_warc_record(n, "response", b"HTTP/2 200\r\n\r\n" + body))
        for n, body in enumerate(bodies)
    ]
    for index, record in enumerate(records):
        # Corrupt the first byte. For gzip, which has a checksum, also test mid-record corruption and truncation.
        corrupt_variants = [
            b"?" + record[1:],
            record[:40] + b"????" + record[44:],
            record[: len(record) // 2],
        ]
        for corrupt_record in (
            corrupt_variants if pack is gzip.compress else corrupt_variants[:1]
        ):
            content = b"".join(
                [*records[:index], corrupt_record, *records[index + 1 :]]
            )
            chunks = list(warc._read_file(pa.BufferReader(content), warc.CHUNK_BYTES))
            assert [chunk.record_id for chunk in chunks if chunk.is_last] == [
                f"urn:{n}" for n in range(5) if n != index
            ]
            assert any(chunk.problem for chunk in chunks)


def test_manifest_excludes_orphan_files_from_failed_attempts(spark, tmp_path):
    (tmp_path / "orphan.warc.gz").write_bytes(gzip.compress(EXTERNAL_WARC))
    chunks_df = warc.chunk_records(
        frame(spark, RECORDS_SCHEMA, [("urn:1", "a:1", b"x")] * 2)
    )
    manifest_df = warc.write_archives(chunks_df, str(tmp_path))
    assert [row.record_id for row in warc.read_archives(manifest_df).collect()] == [
        "urn:1",
        "urn:1",
    ]


def test_missing_chunk_fails_job_and_leaves_no_archive(spark, tmp_path):
    chunks_df = warc.chunk_records(
        frame(spark, RECORDS_SCHEMA, [("urn:1", "a:1", b"abc")]), 1
    )
    with pytest.raises(Exception, match="incomplete or out of order"):
        warc.write_archives(chunks_df.filter("chunk_no != 1"), str(tmp_path))
    assert not list(tmp_path.glob("*.warc.gz"))
    with pytest.raises(NoInputError):
        warc.list_archives(spark, str(tmp_path))


def test_reads_external_archives_and_reports_corrupt_files(spark, tmp_path):
    # The second and third files are intentionally corrupt.
    contents = {
        "plain.warc": EXTERNAL_WARC,
        "cut.warc.gz": gzip.compress(EXTERNAL_WARC[:-7]),
        "junk.warc": b"no archive",
    }
    for name, content in contents.items():
        (tmp_path / name).write_bytes(content)
    rows = warc.read_archives(warc.list_archives(spark, str(tmp_path))).collect()
    valid_records = sorted(
        (row.record_id, bytes(row.data)) for row in rows if not row.problem
    )
    assert valid_records == [("urn:a", b"info"), ("urn:a", b"info"), ("urn:b", b"body")]
    corrupt_files = sorted(
        row.problem.rsplit("/")[-1].split(":")[0] for row in rows if row.problem
    )
    assert corrupt_files == ["cut.warc.gz", "junk.warc"]


def test_filtered_crawl_is_rewritten_byte_for_byte(spark, tmp_path):
    chunks_df = read_crawl(spark, tmp_path)
    metadata_df = chunks_df.select(
        "record_id", substring("date", 1, 10), "http_status", "content_type"
    ).distinct()
    expected = [
        ("urn:2", "2020-01-02", 404, "text/plain"),
        ("urn:3", "2020-01-03", 200, "image/png"),
    ]
    assert_same_rows(metadata_df, [("urn:1", "2020-01-01", None, None), *expected])
    warc.write_archives(
        chunks_df.filter("NOT http_status <=> 404"), str(tmp_path / "out")
    )
    assert [
        gzip.decompress(path.read_bytes()) for path in tmp_path.glob("out/*.warc.gz")
    ] == [CRAWL_RECORDS[0] + CRAWL_RECORDS[2]]


def test_modified_record_gets_new_header_preserving_date_status_and_type(
    spark, tmp_path
):
    modified_df = (
        read_crawl(spark, tmp_path)
        .filter("http_status = 404")
        .withColumn("target_uri", lit("a:new"))
    )
    reloaded_df = warc.read_archives(
        warc.write_archives(modified_df, str(tmp_path / "out")), chunk_bytes=4
    )
    assert_same_rows(reloaded_df.drop("header"), modified_df.drop("header").collect())


def test_invalid_content_lengths_do_not_fail_job(spark, tmp_path):
    # Both Content-Length values are intentionally out of range.
    revisit = make_warc_record(
        1, "revisit", b"HTTP/1.1 200 OK\r\nContent-Length: %d\r\n\r\n" % 10**30
    )
    chunks_df = read_crawl(
        spark,
        tmp_path,
        revisit + b"WARC/1.1\r\nContent-Length: %d\r\n\r\n" % 10**30 + bytes(20),
    )
    assert [(row.payload_bytes, bool(row.problem)) for row in chunks_df.collect()] == [
        (None, False),
        (None, True),
    ]


def test_reading_large_record_uses_bounded_memory(tmp_path):
    size = 32 << 20
    (tmp_path / "large").write_bytes(
        gzip.compress(b"WARC/1.1\r\nContent-Length: %d\r\n\r\n" % size + bytes(size), 1)
    )
    tracemalloc.start()
    with gzip.open(tmp_path / "large") as stream:
        total_bytes = sum(
            len(chunk.data) for chunk in warc._parse_records(stream, warc.CHUNK_BYTES)
        )
    peak_memory = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert total_bytes == size and peak_memory < 2 << 20
