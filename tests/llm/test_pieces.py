"""Tests for SentencePiece encoding and decoding, using the sentencepiece library as a reference."""

from __future__ import annotations

import struct
from unittest import mock

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceNormalizer

from termloom.llm import piece_model as kinds
from termloom.llm import queries
from termloom.llm.piece_model import PieceModel
from termloom.llm.pieces import Decoder, Encoder, decode_ids, encode_texts
from tests.llm.corpora import make_edge_case_docs
from tests.support import assert_same_rows, collect_rows

TEXT_FRAGMENTS = [
    *"abc \n\t▁é🙂語\0.",
    "  ",
    " " * 13,
    "the",
    "ab",
    "<s>",
    "<0x41>",
    "<unk>",
    "42",
    "==",
]
texts = st.lists(
    st.lists(st.sampled_from(TEXT_FRAGMENTS), max_size=20).map("".join), min_size=1
)


def encode_protobuf_field(field_number: int, payload: bytes) -> bytes:
    return bytes([field_number * 8 + 2, len(payload)]) + payload


def build_test_model(
    algorithm, *, byte_fallback=True, squeeze=False, more=(), rules=b"", special=()
):
    """Build a small SentencePiece model with synthetic pieces and scores."""
    entries = [("<unk>", 0, kinds.UNKNOWN), ("<s>", 0, kinds.CONTROL)]
    entries += [
        (f"<0x{byte:02X}>", 0, kinds.BYTE) for byte in range(256 * byte_fallback)
    ]
    pieces = ["▁a", "ab", "bc", "▁ab", "he", "the", "▁the", *more, *"▁abcthe<>s"]
    entries += [
        (piece, -((i + 2) ** 0.5), kinds.NORMAL) for i, piece in enumerate(pieces)
    ]
    entries += [(piece, 0, piece_type) for piece, piece_type in special]
    serialized_pieces = b"".join(
        encode_protobuf_field(
            1,
            encode_protobuf_field(1, piece.encode())
            + struct.pack("<BfBB", 0x15, score, 0x18, piece_type),
        )
        for piece, score, piece_type in entries
    )
    trainer_spec = encode_protobuf_field(
        2, bytes([0x18, algorithm, 0x98, 0x02, byte_fallback])
    )
    return PieceModel(
        serialized_pieces
        + trainer_spec
        + encode_protobuf_field(3, bytes([0x20, squeeze]))
        + rules
    )


@pytest.fixture(scope="module")
def model(spark):
    return queries.load_piece_model(spark)


@pytest.fixture(
    scope="module", params=["given", "unigram", "no_fallback", "squeezing", "phrases"]
)
def coders(request):
    model = {
        "given": lambda: request.getfixturevalue("model"),
        "unigram": lambda: build_test_model(kinds.UNIGRAM),
        "no_fallback": lambda: build_test_model(kinds.BPE, byte_fallback=False),
        "squeezing": lambda: build_test_model(kinds.UNIGRAM, squeeze=True),
        "phrases": lambda: build_test_model(kinds.BPE, more=["c▁a"]),
    }[request.param]()
    return Encoder(model, verify=False), Encoder(model, verify=True), model.original()


@settings(deadline=None, max_examples=150)
@given(texts)
def test_encoder_matches_reference_without_corrections(coders, batch):
    unverified, verified, reference = coders
    assert unverified.encode(pa.array(batch))[0].to_pylist() == reference.encode(batch)
    assert verified.encode(pa.array(batch))[1].all()


@settings(deadline=None, max_examples=60)
@given(texts, st.integers(1, 9))
def test_long_text_encoding_is_independent_of_chunk_size(coders, batch, chunk_bytes):
    (_, verified, reference), text = coders, "".join(batch)
    with mock.patch("termloom.llm.pieces._BATCH_BYTES", chunk_bytes):
        ids, parity = verified.encode(pa.array([text]))
    assert ids.to_pylist() == reference.encode([text]) and parity.all()


def test_decodes_slices_that_cross_text_boundaries(model, monkeypatch):
    monkeypatch.setattr("termloom.llm.pieces._DECODED_IDS", 3)
    batch = ["", "one 🫠 two  three 語", "", "a", "and the last of them", ""]
    ids = pa.array(model.original().encode(batch), pa.list_(pa.int32()))
    assert Decoder(model).decode(ids).cast(pa.string()).to_pylist() == batch


def test_verification_flags_and_corrects_mismatches():
    model = build_test_model(kinds.UNIGRAM)
    model.scores[model.pieces.index("▁the")] = -90.0
    batch = ["ab", "ab the", "", "the"]
    ids, parity = Encoder(model, verify=True).encode(pa.array(batch))
    assert parity.tolist() == [True, False, True, False]
    assert ids.to_pylist() == model.original().encode(batch)


def test_encodes_and_decodes_with_character_map():
    normalizer = SentencePieceNormalizer(
        rule_name="nmt_nfkc",
        add_dummy_prefix=True,
        escape_whitespaces=True,
        remove_extra_whitespaces=True,
    )
    model = build_test_model(kinds.UNIGRAM, rules=normalizer.serialized_model_proto())
    batch = ["ａｂ  the\n\tﬁ ", "①", " ", "", "ｶﾞ"]
    ids, parity = Encoder(model, verify=True).encode(pa.array(batch))
    assert ids.to_pylist() == model.original().encode(batch) and parity[:4].all()
    assert Decoder(model).decode(ids[:3]).to_pylist() == [b"ab the fi", b"1", b""]


def test_round_trip_handles_edge_case_rows(docs_of, model):
    rows = [*make_edge_case_docs(), (20, "a▁b")]
    encoded = encode_texts(docs_of(rows), model)
    reference = model.original()
    expected = [
        (doc_id, reference.decode(ids), ids, len(ids), True, doc_id != 20)
        for doc_id, text in rows
        for ids in [reference.encode(text or "")]
    ]
    columns = ["doc_id", "text", "ids", "n_tokens", "parity", "round_trip"]
    assert_same_rows(decode_ids(encoded, model).select(columns), expected)
    assert (
        collect_rows(decode_ids(encode_texts(docs_of([]), model, verify=False), model))
        == []
    )


def test_decodes_null_control_and_invalid_ids(spark, model):
    the_id = model.pieces.index("▁the")
    lead_byte_id = model.pieces.index("<0xE8>")
    ids = pa.array(
        [None, [], [1, the_id, 2], [the_id, None, -4, 10**6], [lead_byte_id]],
        pa.list_(pa.int32()),
    )
    decoded = decode_ids(spark.createDataFrame(pa.table({"ids": ids})), model).select(
        "text"
    )
    assert collect_rows(decoded) == [
        ("",),
        ("",),
        ("the",),
        ("the" + " ⁇ " * 3,),
        ("�",),
    ]
    assert Decoder(model).decode(ids[1:3]).to_pylist() == [b"", b"the"]


@pytest.mark.parametrize("content", [b"", b"\x0a\x7fshort", b"\x0f", b"\x80"])
def test_rejects_invalid_model_files(content):
    with pytest.raises(ValueError, match="SentencePiece model"):
        PieceModel(content)


def test_piece_ids_query_matches_reference_on_sample(
    spark, sample_dir, sample_texts, model
):
    ids = model.original().encode([text for _, text in sample_texts])
    expected = [
        (row[0], token_ids, len(token_ids), True, True)
        for row, token_ids in zip(sample_texts, ids)
    ]
    assert_same_rows(queries.piece_ids(spark, sample_dir), expected)
