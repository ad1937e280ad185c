"""Tests that streaming encoding matches SentencePiece IDs for both model types and that decoding round-trips."""

import random
import struct
from itertools import product
from pathlib import Path

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor

from pricewatch.errors import ConfigurationError
from pricewatch.llm import queries
from pricewatch.llm.pieces import (
    PieceCodec,
    _parse_model_metadata,
    _Encoder,
    encode_documents,
    viterbi,
)
from tests.llm.corpus import (
    DOCS_SCHEMA,
    EDGE_CASE_TEXTS,
    documents,
    tokenizer_path,
    with_conflicting_columns,
)
from tests.support import (
    assert_same_rows,
    evaluate,
    frame,
    get_physical_plan,
    read_stored_rows,
)

TOKENIZER_PATH = tokenizer_path(queries.PIECE_MODEL)
REFERENCE_TOKENIZER = SentencePieceProcessor(model_file=TOKENIZER_PATH)


def build_unigram_model(extra_type: int = 1) -> bytes:
    """Build a synthetic unigram model over three letters, with no byte fallback and scores that sum without rounding."""

    def serialize_piece(piece: str, score: float, piece_type: int) -> bytes:
        body = b"\x0a%c%b\x15%b\x18%c" % (
            len(piece.encode()),
            piece.encode(),
            struct.pack("<f", score),
            piece_type,
        )
        return b"\x0a%c%b" % (len(body), body)

    rng = random.Random(3)
    ngrams = [
        "".join(letters)
        for length in (2, 3, 4)
        for letters in product("abc▁", repeat=length)
    ]
    pieces = [
        serialize_piece(piece, -rng.randint(64, 512) / 64, 1)
        for piece in [*"abc▁", *rng.sample(ngrams, 90)]
    ]
    return b"".join(
        [serialize_piece("<unk>", 0, 2), *pieces, serialize_piece("zz", -3, extra_type)]
    )


@pytest.fixture(scope="module")
def encoder():
    model = Path(TOKENIZER_PATH).read_bytes()
    return _Encoder(model, *_parse_model_metadata(model))


def test_sample_documents(spark, data_dir):
    encoded = [
        (row["doc_id"], REFERENCE_TOKENIZER.encode(row["text"]))
        for row in read_stored_rows(data_dir, "documents")
    ]
    assert_same_rows(
        queries.piece_round_trip(spark, data_dir),
        [(i, ids, len(ids), True) for i, ids in encoded],
    )


def test_edge_case_rows_are_encoded_once_without_shuffle(spark):
    rows = [*enumerate(EDGE_CASE_TEXTS), (None, "no id"), (4, "a"), (99, "a▁b")]
    encoded_df = encode_documents(
        with_conflicting_columns(
            frame(spark, DOCS_SCHEMA, rows), "piece_ids", "n_pieces"
        ),
        TOKENIZER_PATH,
    )
    expected = [
        (i, REFERENCE_TOKENIZER.encode(text or ""), i != 99, "mine") for i, text in rows
    ]
    assert_same_rows(
        encoded_df.select("doc_id", "piece_ids", "round_trip", "row"), expected
    )
    assert (
        "Exchange" not in get_physical_plan(encoded_df)
        and get_physical_plan(encoded_df).count("encode_pieces(") == 1
    )


@settings(max_examples=300, deadline=None)
@given(
    st.lists(
        st.text()
        | st.text(" \nabeinrst.-=1é😀", max_size=200)
        | st.text("abt", max_size=200),
        max_size=4,
    )
)
def test_arbitrary_texts_match_reference(encoder, texts):
    assert encoder.encode(pa.array(texts, pa.string())).to_pylist() == [
        REFERENCE_TOKENIZER.encode(text) for text in texts
    ]


def test_encodes_text_exceeding_slice_size(encoder):
    texts = ["first", "many words, over and over " * 200_000, "", "last"]
    phrase_ids = REFERENCE_TOKENIZER.encode("many words, over and over")
    expected = [
        REFERENCE_TOKENIZER.encode("first"),
        phrase_ids * 200_000 + [REFERENCE_TOKENIZER.piece_to_id("▁")],
        [],
        REFERENCE_TOKENIZER.encode("last"),
    ]
    assert encoder.encode(pa.array(texts)).equals(
        pa.array(expected, pa.list_(pa.int32()))
    )


def test_unigram_model_matches_reference():
    model = build_unigram_model()
    rng = random.Random(5)
    reference_tokenizer = SentencePieceProcessor(model_proto=model)
    texts = [
        "".join(rng.choices("aabbcc  zé", k=rng.randint(0, 300))) for _ in range(200)
    ]
    assert _Encoder(model, *_parse_model_metadata(model)).encode(
        pa.array(texts)
    ).to_pylist() == reference_tokenizer.encode(texts)


def test_viterbi_emits_pieces_with_bounded_lookahead(encoder):
    text = "".join(random.Random(1).choices("etaoinshr", k=20_000))
    read_positions = []
    matches = (
        read_positions.append(pos) or (pos, piece)
        for pos, piece in encoder._automaton.iter(text)
    )
    emitted_chars = 0
    for pieces in viterbi(text, matches, encoder._step, encoder._longest):
        assert read_positions[-1] - emitted_chars <= 6 * encoder._longest
        emitted_chars += sum(map(len, pieces))
    assert emitted_chars == len(text)


def test_encode_decode_round_trip(spark):
    codec = PieceCodec(spark, TOKENIZER_PATH)
    assert evaluate(
        spark, lambda text: codec.decode(codec.encode(text)), EDGE_CASE_TEXTS
    ) == ["", *EDGE_CASE_TEXTS[1:]]


def test_decodes_edge_case_ids(spark):
    word_ids = REFERENCE_TOKENIZER.encode("word")
    truncated_utf8_ids = [
        REFERENCE_TOKENIZER.piece_to_id(piece) for piece in ("<0xE2>", "<0x82>")
    ]
    sequences = [
        None,
        [],
        [1, *word_ids, 2],
        [*word_ids, *truncated_utf8_ids, *word_ids],
        [*word_ids, 0],
        [*word_ids, None],
        [*word_ids, 10**6],
    ]
    expected = [
        "",
        "",
        "word",
        REFERENCE_TOKENIZER.decode(sequences[3]),
        *[REFERENCE_TOKENIZER.decode(sequences[4])] * 3,
    ]
    assert (
        evaluate(
            spark, PieceCodec(spark, TOKENIZER_PATH).decode, sequences, "array<int>"
        )
        == expected
    )


def test_empty_input(spark):
    assert encode_documents(documents(spark, []), TOKENIZER_PATH).collect() == []


def test_rejects_user_defined_pieces():
    with pytest.raises(ConfigurationError):
        _parse_model_metadata(build_unigram_model(extra_type=4))
