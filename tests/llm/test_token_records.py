"""Tests for token records: reference tokenizer parity, file format and corruption detection. Texts are synthetic."""

import random
import struct
import zlib
from itertools import accumulate, pairwise

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from pricewatch.errors import NoInputError
from pricewatch.llm import queries, text_encoder, token_records
from pricewatch.llm.common import read_tokenizer_file
from pricewatch.llm.framing import crc32c
from pricewatch.llm.token_records import (
    find_corrupt_records,
    read_shuffled,
    read_token_records,
    write_token_records,
)
from tests.llm.corpus import (
    DOCS_SCHEMA,
    EDGE_CASE_TEXTS,
    documents,
    generate_words,
    tokenizer_path,
    with_conflicting_columns,
)
from tests.support import assert_same_rows, frame, read_stored_rows

TOKENIZER_PATH = tokenizer_path(queries.WORD_TOKENIZER)
REFERENCE_TOKENIZER = Tokenizer.from_file(TOKENIZER_PATH)
ENCODER = text_encoder.TextEncoder(read_tokenizer_file(TOKENIZER_PATH))


def expected_records(
    rows: list[tuple], tokenizer: Tokenizer = REFERENCE_TOKENIZER, end_id: int = 1
) -> list[tuple]:
    rows = sorted(rows, key=lambda row: (row[0] is None, row[0] or 0, row[1] or ""))
    sequences = [
        [*tokenizer.encode(text or "", add_special_tokens=False).ids, end_id]
        for _, text in rows
    ]
    starts = accumulate(map(len, sequences), initial=0)
    return [
        (doc_id, start, len(ids), ids)
        for (doc_id, _), start, ids in zip(rows, starts, sequences)
    ]


def bit_by_bit(data: bytes) -> int:
    crc = 0xFFFFFFFF
    for byte in data:
        crc ^= byte
        for _ in range(8):
            crc = crc >> 1 ^ (0x82F63B78 if crc & 1 else 0)
    return crc ^ 0xFFFFFFFF


def assert_ids_match_reference(texts: list[str]) -> None:
    ids, offsets = ENCODER.encode(pa.array(texts))
    actual = [ids[start:stop].tolist() for start, stop in pairwise(offsets)]
    assert actual == [
        REFERENCE_TOKENIZER.encode(text, add_special_tokens=False).ids for text in texts
    ]


def test_crc32c_matches_reference():
    values = [
        b"123456789",
        *(
            random.Random(size).randbytes(size)
            for size in [*range(70), 1019, 1020, 1021, 20_000]
        ),
    ]
    assert crc32c(values).tolist() == [0xE3069283, *map(bit_by_bit, values[1:])]


@settings(deadline=None, max_examples=300)
@given(
    st.lists(
        st.sampled_from([*"aSs'tİΣé́̇ \n\xa0\x1c1.", "<|endoftext|>"])
        | st.characters(codec="utf-8")
    )
)
def test_cached_word_ids_match_full_text_encoding(fragments):
    assert_ids_match_reference(["".join(fragments)] * 2)


def test_code_points_below_u0600_match_reference():
    assert_ids_match_reference(
        [f"{c} a{c}b {c}{c}'S .{c}1" for c in map(chr, range(0x600))]
    )


def test_full_cache_does_not_change_token_ids(monkeypatch):
    monkeypatch.setattr(text_encoder, "_CACHED_WORDS", 8)
    for seed in (1, 2, 1):
        assert_ids_match_reference(
            [", ".join(generate_words(random.Random(seed), 50)).title()]
        )


def test_sample_documents(spark, data_dir):
    records = expected_records(
        [
            (row["doc_id"], row["text"])
            for row in read_stored_rows(data_dir, "documents")
        ]
    )
    expected = [
        (*metadata, zlib.crc32(np.array(ids, "<u4"))) for *metadata, ids in records
    ]
    assert_same_rows(queries.token_record_round_trip(spark, data_dir), expected)


@pytest.mark.parametrize(
    "name, end_id",
    [(queries.WORD_TOKENIZER, 1), (queries.BYTE_LEVEL_TOKENIZER, 70_000)],
)
def test_edge_case_rows_round_trip_with_both_tokenizer_types(
    spark, tmp_path, no_broadcast, name, end_id
):
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        (None, "no id"),
        (-(2**63), "b"),
        (5, "a repeated id"),
        (5, "a repeated id"),
    ]
    docs_df = with_conflicting_columns(
        frame(spark, DOCS_SCHEMA, rows), "start", "ids", "name"
    )
    path = tokenizer_path(name)
    write_token_records(docs_df, str(tmp_path), path, end_id, file_bytes=100)
    expected = expected_records(rows, Tokenizer.from_file(path), end_id)
    assert_same_rows(read_token_records(spark, str(tmp_path)), expected)


def test_long_text_is_written_as_single_record(spark, tmp_path):
    write_token_records(
        documents(spark, ["word, " * 2_000_000]), str(tmp_path), TOKENIZER_PATH, 1
    )
    expected = np.array(
        [*REFERENCE_TOKENIZER.encode("word,").ids * 2_000_000, 1], "<u4"
    ).tobytes()
    assert read_token_records(spark, str(tmp_path), packed=True).first().ids == expected


def test_reference_parser_reads_record_and_index_files(spark, tmp_path):
    def compute_masked_crc(data: bytes) -> int:
        checksum = bit_by_bit(data)
        return ((checksum >> 15 | checksum << 17) + 0xA282EAD8) % 2**32

    rows = list(enumerate(generate_words(random.Random(1), 40)))[::-1]
    parsed_records = []
    write_token_records(
        frame(spark, DOCS_SCHEMA, rows),
        str(tmp_path),
        TOKENIZER_PATH,
        1,
        file_bytes=300,
    )
    for path in sorted(tmp_path.glob("*.records")):
        content = path.read_bytes()
        index_entries = []
        offset = 0
        token_offset = 0
        while offset < len(content):
            length, length_checksum = struct.unpack_from("<QI", content, offset)
            payload, checksum = struct.unpack_from(f"<{length}sI", content, offset + 12)
            assert (length_checksum, checksum) == (
                compute_masked_crc(content[offset : offset + 8]),
                compute_masked_crc(payload),
            )
            doc_id, _, _, *ids = struct.unpack(f"<q?B{(length - 10) // 2}H", payload)
            parsed_records.append((doc_id, ids))
            index_entries.append((offset, length + 16, token_offset))
            offset = offset + length + 16
            token_offset = token_offset + len(ids)
        assert (
            np.fromfile(path.with_suffix(".index"), token_records.INDEX_ENTRY).tolist()
            == index_entries
        )
    assert parsed_records == [
        (doc_id, ids) for doc_id, _, _, ids in expected_records(rows)
    ]


def test_shuffled_read_is_complete_and_deterministic_per_seed(spark, tmp_path):
    rows = list(enumerate(generate_words(random.Random(2), 300)))
    for subdir, file_bytes in (("many", 500), ("one", 1 << 20)):
        write_token_records(
            frame(spark, DOCS_SCHEMA, rows),
            str(tmp_path / subdir),
            TOKENIZER_PATH,
            1,
            file_bytes,
        )
    read_configs = [("many", 1), ("one", 1), ("many", 2)]
    baseline, same_seed_rows, other_seed_rows = (
        read_shuffled(spark, str(tmp_path / subdir), seed).collect()
        for subdir, seed in read_configs
    )
    assert baseline == same_seed_rows != other_seed_rows and baseline != sorted(
        baseline
    ) == sorted(other_seed_rows) == expected_records(rows)


@pytest.mark.parametrize(
    "place",
    [0, 9, 22, -1, None],
    ids=["length", "its checksum", "id", "checksum", "cut"],
)
def test_read_fails_on_corrupt_file(spark, tmp_path, place):
    write_token_records(
        documents(spark, ["one text", "another"]), str(tmp_path), TOKENIZER_PATH, 1
    )
    (path,) = tmp_path.glob("*.records")
    # Deliberately corrupt the file: flip a bit at the given offset, or truncate if the offset is None.
    content = bytearray(path.read_bytes())
    content[place or 0] ^= place is not None
    path.write_bytes(content if place is not None else content[:-5])
    with pytest.raises(Exception, match=f"{path.stem} is damaged"):
        read_token_records(spark, str(tmp_path)).collect()


def test_corrupt_records_are_reported_and_skipped_when_resuming_epoch(spark, tmp_path):
    rows = [(doc_id, "word") for doc_id in range(30)]
    output_dir = str(tmp_path)
    # Each frame is 30 bytes and holds two token IDs, giving three files of ten records.
    write_token_records(
        frame(spark, DOCS_SCHEMA, rows), output_dir, TOKENIZER_PATH, 1, file_bytes=300
    )
    epoch_rows, (first_file, second_file, third_file) = read_shuffled(
        spark, output_dir, 5
    ).collect(), sorted(tmp_path.glob("*.records"))
    # Deliberately corrupt the length field of record 1, truncate record 19, and delete the last file.
    first_file.write_bytes(
        first_file.read_bytes()[:30] + b"\xff" + first_file.read_bytes()[31:]
    )
    second_file.write_bytes(second_file.read_bytes()[:-1])
    third_file.unlink()
    corrupt_df = find_corrupt_records(spark, output_dir)
    corrupt_ids = {1, *range(19, 30)}
    assert sorted(row.start for row in corrupt_df.collect()) == [
        2 * doc_id for doc_id in sorted(corrupt_ids)
    ]
    resumed_df = read_shuffled(
        spark, output_dir, 5, after=epoch_rows[9].start, without=corrupt_df
    )
    assert resumed_df.collect() == [
        row for row in epoch_rows[10:] if row.doc_id not in corrupt_ids
    ]
    with pytest.raises(Exception, match="checksum is wrong"):
        read_shuffled(
            spark, output_dir, 5, without=corrupt_df.filter("start < 40")
        ).collect()


def test_handles_empty_input_and_ignores_orphan_files(spark, tmp_path):
    (tmp_path / "orphan.records").write_bytes(b"left by a lost task")
    with pytest.raises(NoInputError):
        read_token_records(spark, str(tmp_path))
    assert (
        write_token_records(
            frame(spark, DOCS_SCHEMA, []), str(tmp_path), TOKENIZER_PATH, 1
        ).collect()
        == []
    )
    assert (
        read_token_records(spark, str(tmp_path)).collect()
        == read_shuffled(spark, str(tmp_path), 1).collect()
        == []
    )
