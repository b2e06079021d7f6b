"""Tests for SentencePiece encoding and decoding: parity with the library and round trips."""

import random
import struct

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from regionflow.llm import queries
from regionflow.llm.pieces import (
    WORD_BOUNDARY_MARKER,
    PieceModel,
    decode_pieces,
    encode_pieces,
)
from tests.llm.support import EDGE_CASE_DOCUMENTS, create_corpus, table
from tests.support import records, rows


@pytest.fixture(scope="module")
def model():
    return queries.standard_pieces()


def encode_texts(model: PieceModel, texts: list[str]) -> list[list[int]]:
    batches = model.encode(pa.array(texts, pa.string()))
    return [row for _, ids in batches for row in ids.to_lists().to_pylist()]


def build_unigram_model_file(scores: dict[str, float]) -> bytes:
    """Serialize a synthetic unigram model as protobuf, with ``<unk>`` as its first piece."""

    def encode_field(field_number: int, payload: bytes) -> bytes:
        return bytes([field_number << 3 | 2, len(payload)]) + payload

    unknown_entry = encode_field(1, encode_field(1, b"<unk>") + b"\x18\x02")
    entries = [
        encode_field(1, text.encode()) + struct.pack("<Bf", 0x15, score)
        for text, score in scores.items()
    ]
    return unknown_entry + b"".join(encode_field(1, entry) for entry in entries)


@settings(max_examples=25, deadline=None, database=None, derandomize=True)
@given(
    st.lists(
        st.text() | st.text(f"eanth {WORD_BOUNDARY_MARKER}\n.=-"),
        min_size=1,
        max_size=30,
    )
)
def test_token_ids_match_sentencepiece(model, texts):
    assert encode_texts(model, texts) == model.processor.encode(texts)


def test_repeated_characters_with_tied_ranks_match_sentencepiece(model):
    texts = [f"a{character * length}b" for character in " -.a" for length in range(100)]
    assert encode_texts(model, texts) == model.processor.encode(texts)


def test_unigram_model_selects_most_likely_segmentation(tmp_path):
    rng = random.Random(6)
    pieces = [
        WORD_BOUNDARY_MARKER,
        "a",
        "b",
        "ab",
        "ba",
        "aab",
        "bab",
        "bc",
        f"{WORD_BOUNDARY_MARKER}a",
        f"{WORD_BOUNDARY_MARKER}ab",
        f"b{WORD_BOUNDARY_MARKER}b",
    ]
    model_path = tmp_path / "unigram.model"
    model_path.write_bytes(
        build_unigram_model_file(
            {piece: -rng.randrange(9, 99) / 16 for piece in pieces}
        )
    )
    model = PieceModel.load(str(model_path))
    texts = ["".join(rng.choices("aaabbbc? ", k=length % 25)) for length in range(500)]
    assert not model.is_bpe
    assert encode_texts(model, texts) == model.processor.encode(texts)


def test_edge_case_documents_round_trip(spark, model):
    docs = create_corpus(spark, EDGE_CASE_DOCUMENTS)
    encoded_df = encode_pieces(docs, model)
    assert rows(encoded_df.select("round_trips").distinct()) == [(True,)]
    assert rows(decode_pieces(encoded_df, model)) == rows(
        docs.select("doc_id", "text").fillna("")
    )


def test_text_with_word_boundary_marker_is_flagged_as_lossy(spark, model):
    [row] = records(
        encode_pieces(create_corpus(spark, [(1, f"a{WORD_BOUNDARY_MARKER}b")]), model)
    )
    assert not row["round_trips"] and row["ids"] == model.processor.encode("a b")


def test_invalid_token_ids_decode_to_fallback_text(spark, model):
    input_rows = [
        (1, None),
        (2, [1, None, 2]),
        (3, [-5]),
        (4, [10**6]),
        (5, [model.byte_ids[0xFF]]),
    ]
    decoded = rows(
        decode_pieces(table(spark, "doc_id long, ids array<int>", input_rows), model)
    )
    unknown = model.processor.decode([0])
    assert [text for _, text in decoded] == [
        "",
        "",
        unknown,
        unknown,
        "\N{REPLACEMENT CHARACTER}",
    ]


def test_empty_input_returns_no_rows(spark, model):
    assert (
        rows(decode_pieces(encode_pieces(create_corpus(spark, []), model), model)) == []
    )


def test_sample_token_ids_match_sentencepiece(spark, sample, model):
    actual = records(queries.sentencepiece_encoding(spark, sample.path))
    texts = {row["doc_id"]: row["text"] for row in sample.records("documents")}
    assert len(actual) == len(texts) and all(row["round_trips"] for row in actual)
    assert all(
        row["ids"] == model.processor.encode(texts[row["doc_id"]]) for row in actual
    )
