"""Test token counts and SentencePiece IDs against the reference libraries."""

import random
import struct

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from barcast.llm import queries
from barcast.llm.piece_model import PieceModel
from barcast.llm.pieces import decode_batch, decode_pieces, encode_batch, encode_pieces
from barcast.llm.suffix_array import find_all
from barcast.llm.token_counts import ByteBpe, count_tokens
from barcast.scratch import materialize
from tests.llm.corpus import EDGE_CASE_ROWS, documents, to_sorted_tuples

FRAGMENTS = [
    " ",
    "  ",
    "\n",
    "\t",
    "\x1c",
    "\x85",
    "\u00a0",
    "\u3000",
    "'s",
    "'ll",
    "'",
    "a",
    "aaa",
    "the",
    "1",
    "===",
]
FRAGMENTS += [
    "<|endoftext|>",
    "<s>",
    "<0x41>",
    "▁",
    "é",
    "日本",
    "🧬",
    "\u0558",
    "\U000323b0",
    " " * 300,
    "ab" * 200,
]
TEXTS = st.lists(
    st.lists(st.sampled_from(FRAGMENTS) | st.text(max_size=4), max_size=12).map(
        "".join
    ),
    max_size=20,
)


@pytest.fixture(scope="module")
def bpe(tokenizer_dir):
    path = f"{tokenizer_dir}/{queries.BPE_VOCABULARY}"
    reference = Tokenizer.from_file(path)
    return ByteBpe.load(path), lambda text: len(
        reference.encode(text or "", add_special_tokens=False)
    )


@pytest.fixture(scope="module")
def pieces(tokenizer_dir):
    path = f"{tokenizer_dir}/{queries.PIECE_VOCABULARY}"
    return PieceModel.load(path), SentencePieceProcessor(model_file=path)


@settings(deadline=None, max_examples=150)
@given(texts=TEXTS)
def test_token_counts_match_reference(bpe, texts):
    vocabulary, reference_count = bpe
    assert vocabulary.count(pa.array(texts, pa.string())).tolist() == [
        reference_count(text) for text in texts
    ]


def test_token_counts_for_edge_case_rows(spark, bpe):
    vocabulary, reference_count = bpe
    counts_df = count_tokens(documents(spark, EDGE_CASE_ROWS), vocabulary)
    assert to_sorted_tuples(counts_df, *counts_df.columns) == to_sorted_tuples(
        (
            doc_id,
            len((text or "").encode()),
            reference_count(text),
            reference_count(text) > 1024,
        )
        for doc_id, text in EDGE_CASE_ROWS
    )
    assert count_tokens(documents(spark, []), vocabulary).isEmpty()


def test_invalid_utf8_counts_as_replacement_character(spark, bpe):
    # This text is intentionally invalid UTF-8.
    docs = spark.sql("select 1 as doc_id, string(x'61ff62') as text")
    assert to_sorted_tuples(count_tokens(docs, bpe[0]), "n_tokens") == [
        (bpe[1]("a\ufffdb"),)
    ]


def test_rejects_non_byte_level_vocabulary(tokenizer_dir):
    with pytest.raises(ValueError, match="byte-level"):
        ByteBpe.load(f"{tokenizer_dir}/word_bpe_49k.json")


@given(
    st.lists(st.integers(0, 2), min_size=1, max_size=200),
    st.lists(st.lists(st.integers(0, 3), max_size=6)),
)
def test_suffix_array_finds_every_occurrence(symbols, patterns):
    patterns = [*patterns, symbols[-40:]]
    matrix = np.array([pattern + [0] * (40 - len(pattern)) for pattern in patterns])
    starts, pattern_ids = find_all(
        np.array(symbols), matrix, np.array([len(pattern) for pattern in patterns])
    )
    assert sorted(zip(starts, pattern_ids)) == [
        (start, pattern_id)
        for start in range(len(symbols))
        for pattern_id, pattern in enumerate(patterns)
        if pattern and symbols[start : start + len(pattern)] == pattern
    ]


@settings(deadline=None, max_examples=60)
@given(texts=TEXTS)
def test_piece_ids_match_reference(pieces, texts):
    model, reference = pieces
    assert encode_batch(model, pa.array(texts, pa.string())).to_pylist() == [
        reference.encode(text) for text in texts
    ]


@settings(deadline=None)
@given(
    ids=st.lists(
        st.integers(3, 300) | st.integers(3, 31_999) | st.just(0), max_size=10
    ),
    marked=st.booleans(),
)
def test_decoding_arbitrary_ids_matches_reference(pieces, ids, marked):
    model, reference = pieces
    ids = [reference.bos_id(), *ids, reference.eos_id()] if marked else ids
    assert decode_batch(model, pa.array([ids], pa.list_(pa.int32()))).to_pylist() == [
        reference.decode(ids)
    ]


def test_encodes_and_decodes_edge_case_rows(spark, pieces):
    model, reference = pieces
    rows = [*EDGE_CASE_ROWS, (1, "a▁mark")]
    encoded = materialize(encode_pieces(documents(spark, rows), model))
    assert to_sorted_tuples(encoded, *encoded.columns) == to_sorted_tuples(
        (doc_id, ids := reference.encode(text or ""), len(ids), doc_id != 1)
        for doc_id, text in rows
    )
    expected = [
        (doc_id, text or "") for doc_id, text in [*EDGE_CASE_ROWS, (1, "a mark")]
    ]
    assert to_sorted_tuples(
        decode_pieces(encoded, model), "doc_id", "text"
    ) == to_sorted_tuples(expected)
    assert decode_pieces(encode_pieces(documents(spark, []), model), model).isEmpty()
    invalid_df = spark.createDataFrame(
        [(1, None), (2, [None]), (3, [-1, 10**6])], "doc_id long, piece_ids array<int>"
    )
    assert to_sorted_tuples(decode_pieces(invalid_df, model), "doc_id", "text") == [
        (1, ""),
        (2, " ⁇ "),
        (3, " ⁇  ⁇ "),
    ]


def _make_sentencepiece_model(
    scores: dict[str, float], model_type: int, tidies_spaces: bool = False
) -> bytes:
    def encode_field(field_number: int, payload: bytes) -> bytes:
        return bytes([field_number << 3 | 2, len(payload)]) + payload

    vocabulary = [("<unk>", 0, 2), *((f"<0x{byte:02X}>", 0, 6) for byte in range(256))]
    vocabulary += [(piece, score, 1) for piece, score in scores.items()]
    entries = (
        encode_field(1, piece.encode())
        + struct.pack("<BfBB", 21, score, 24, piece_type)
        for piece, score, piece_type in vocabulary
    )
    trainer_spec = bytes([24, model_type, 0x98, 2, 1])
    normalizer_spec = bytes([32, tidies_spaces])
    return (
        b"".join(encode_field(1, entry) for entry in entries)
        + encode_field(2, trainer_spec)
        + encode_field(3, normalizer_spec)
    )


@pytest.mark.parametrize("kind", [1, 2], ids=["unigram", "bpe"])
@pytest.mark.parametrize("seed", range(5))
def test_encoding_matches_reference_for_random_vocabularies_with_tied_scores(
    tmp_path, kind, seed
):
    rng = random.Random(seed)
    path = tmp_path / "random.model"
    random_pieces = [
        rng.choice(["", "▁"]) + "".join(rng.choices("abc", k=rng.randint(1, 4)))
        for _ in range(90)
    ]
    path.write_bytes(
        _make_sentencepiece_model(
            {piece: -rng.randint(1, 9) for piece in [*"abc▁", *random_pieces]}, kind
        )
    )
    texts = [
        "".join(rng.choices("aaabbbcc é", k=rng.randint(0, 40))) for _ in range(300)
    ]
    expected = SentencePieceProcessor(model_file=str(path)).encode(texts)
    assert encode_batch(PieceModel.load(path), pa.array(texts)).to_pylist() == expected


def test_rejects_model_with_lossy_normalization(tmp_path):
    (tmp_path / "lossy.model").write_bytes(
        _make_sentencepiece_model({"a": -1, "▁": -1}, 1, tidies_spaces=True)
    )
    with pytest.raises(ValueError, match="white space"):
        PieceModel.load(tmp_path / "lossy.model")


def test_tokenizer_queries_match_reference_on_full_corpus(
    spark, corpus_dir, bpe, pieces
):
    texts = to_sorted_tuples(
        queries.read_corpus_table(spark, corpus_dir), "doc_id", "text"
    )
    expected_counts = [(doc_id, bpe[1](text)) for doc_id, text in texts]
    assert (
        to_sorted_tuples(queries.token_counts(spark, corpus_dir), "doc_id", "n_tokens")
        == expected_counts
    )
    expected_ids = [(doc_id, pieces[1].encode(text), True) for doc_id, text in texts]
    assert (
        to_sorted_tuples(
            queries.sentence_pieces(spark, corpus_dir),
            "doc_id",
            "piece_ids",
            "round_trip",
        )
        == expected_ids
    )
