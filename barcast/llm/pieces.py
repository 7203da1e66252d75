"""SentencePiece encoding and decoding, using a suffix array to match pieces.

Each task concatenates the distinct words in a batch and indexes them with a suffix array. Binary search finds all
occurrences of each vocabulary piece, and these form the edges of a lattice. The edges are sorted by position and
relaxed for all words at once, recording the last piece of the best path to each position. For a unigram model this
is the highest-scoring path; for BPE it is the only path whose adjacent pieces are all compatible. Both produce the
same ids as the ``sentencepiece`` library. No shuffle is required.
"""

from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barcast.llm.documents import BATCH_BYTES, map_texts, texts
from barcast.llm.piece_model import SPACE_MARK, PieceModel
from barcast.llm.ragged import (
    lengths_to_bounds,
    split_at_offsets,
    from_lists,
    slices_by_size,
    concat_ranges,
    row_sums,
    to_bytes,
    to_lists,
)
from barcast.llm.suffix_array import find_all

LATTICE_BYTES = 2**19
# Vectorised steps are not worth the overhead once only a few long segments remain, such as runs of one character.
MIN_EDGES_PER_STEP = 128
# Decoding emits one replacement character per invalid UTF-8 byte.
INVALID_BYTES = dict.fromkeys(range(0xDC80, 0xDD00), "\ufffd")


class Lattice(NamedTuple):
    """Lattice edges sorted by end offset within their segment. Edges with the same offset form one step.

    ``cuts`` marks the segment boundaries. No edge crosses a boundary, so each segment is solved independently.
    """

    starts: np.ndarray
    ends: np.ndarray
    pieces: np.ndarray
    steps: np.ndarray
    cuts: np.ndarray


def _build_lattice(
    model: PieceModel, symbols: np.ndarray, word_bounds: np.ndarray
) -> Lattice:
    starts, pieces = find_all(symbols, model.spellings, model.lengths)
    ends = starts + model.lengths.astype(np.int32).take(pieces)
    within_word = ends <= np.repeat(
        word_bounds[1:].astype(np.int32), np.diff(word_bounds)
    ).take(starts)
    starts = starts[within_word]
    ends = ends[within_word]
    pieces = pieces[within_word]
    positions = np.arange(len(symbols) + 1, dtype=np.int32)
    max_ends = np.zeros(len(symbols) + 1, np.int32)
    np.maximum.at(max_ends[1:], starts, ends)
    cuts = np.maximum.accumulate(max_ends) <= positions
    offsets = (positions[:-1] - np.maximum.accumulate(positions * cuts)[:-1]).take(
        ends - 1
    )
    order = np.argsort(
        offsets.astype(np.min_scalar_type(offsets.max(initial=0))), kind="stable"
    )
    return Lattice(
        starts.take(order),
        ends.take(order),
        pieces.take(order),
        lengths_to_bounds(np.bincount(offsets)),
        cuts,
    )


def _relax_by_score(model: PieceModel, lattice: Lattice) -> np.ndarray:
    """Return the last piece of the Viterbi path to each position, breaking ties by the longer last piece."""
    last_piece = np.full(len(lattice.cuts), model.unknown, np.int32)
    best_score = np.zeros(len(lattice.cuts))
    for low, high in pairwise(lattice.steps):
        starts, ends, pieces = (column[low:high] for column in lattice[:3])
        scores = (
            np.where(lattice.cuts[starts], 0, best_score[starts]) + model.scores[pieces]
        )
        order = np.lexsort((starts, -scores, ends))
        best_edges = order[np.diff(ends[order], prepend=0) > 0]
        last_piece[ends[best_edges]], best_score[ends[best_edges]] = (
            pieces[best_edges],
            scores[best_edges],
        )
    return last_piece


def _relax_by_merges(model: PieceModel, lattice: Lattice) -> np.ndarray:
    """Return the last BPE piece at each position: the only edge that is compatible with the preceding piece."""
    last_piece = np.full(len(lattice.cuts), model.unknown, np.int32)
    compatible = model.merge_rules.compatible
    steps = lattice.steps[
        : np.flatnonzero(np.diff(lattice.steps) >= MIN_EDGES_PER_STEP).max(initial=0)
        + 2
    ]
    for low, high in pairwise(steps):
        starts, ends, pieces = (column[low:high] for column in lattice[:3])
        prev_pieces = np.where(
            lattice.cuts.take(starts), model.unknown, last_piece.take(starts)
        )
        valid_edges = np.flatnonzero(compatible(prev_pieces, pieces))
        last_piece[ends.take(valid_edges)] = pieces.take(valid_edges)
    candidates = np.unique(lattice.pieces[steps[-1] :])
    successors = {}
    last_piece_view = last_piece.data
    for start, end, piece in zip(
        *(column[steps[-1] :].data for column in lattice[:3]), strict=True
    ):
        prev = model.unknown if lattice.cuts[start] else last_piece_view[start]
        if prev not in successors:
            successors[prev] = set(
                candidates[
                    compatible(np.full_like(candidates, prev), candidates)
                ].tolist()
            )
        if piece in successors[prev]:
            last_piece_view[end] = piece
    return last_piece


def _backtrack_piece_ends(
    model: PieceModel, last_piece: np.ndarray, cuts: np.ndarray
) -> np.ndarray:
    """Backtrack from the end of each segment and return the end positions of the pieces on the best paths."""
    is_piece_end = cuts.copy()
    positions = np.flatnonzero(cuts)[1:]
    lengths = np.maximum(model.lengths, 1)
    while len(positions):
        positions = positions - lengths[last_piece[positions]]
        positions = positions[~cuts[positions]]
        is_piece_end[positions] = True
    return np.flatnonzero(is_piece_end)[1:]


def _encode_words(model: PieceModel, words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the flattened piece ids and the piece count per word. Unknown characters use byte fallback."""
    data, _ = to_bytes(words)
    code_points = np.frombuffer(data.tobytes().decode().encode("utf-32-le"), np.int32)
    word_bounds = lengths_to_bounds(pc.utf8_length(words).to_numpy())
    lattice = _build_lattice(
        model, model.character_ids.take(code_points, mode="clip"), word_bounds
    )
    last_piece = (
        _relax_by_merges(model, lattice)
        if model.merge_rules
        else _relax_by_score(model, lattice)
    )
    ends = _backtrack_piece_ends(model, last_piece, lattice.cuts)

    is_unk = last_piece[ends] == model.unknown
    char_bounds = np.append(np.flatnonzero(data & 0xC0 != 0x80), len(data))
    widths = np.where(is_unk, np.diff(char_bounds)[ends - 1], 1)
    ids = np.repeat(last_piece[ends], widths)
    ids[ids == model.unknown] = model.byte_ids[
        data[concat_ranges(char_bounds[ends[is_unk] - 1], widths[is_unk])]
    ]
    return ids, row_sums(widths, np.searchsorted(ends, word_bounds, "right"))


def encode_batch(model: PieceModel, batch: pa.Array) -> pa.ListArray:
    """Encode each text as a list of piece ids."""
    batch = pc.replace_substring(batch.cast(pa.string()), SPACE_MARK, " ")
    if model.dummy_prefix:
        batch = pc.if_else(
            pc.equal(batch, ""), "", pc.binary_join_element_wise("", batch, " ")
        )
    data, bounds = to_bytes(batch)
    is_space = data == ord(" ")
    words = split_at_offsets(
        data, bounds, np.flatnonzero(is_space[1:] & ~is_space[:-1]) + 1
    )
    encoded = [pa.array([], pa.list_(pa.int32()))]
    for chunk in slices_by_size(
        pc.binary_length(words.distinct).to_numpy(), LATTICE_BYTES
    ):
        ids, counts = _encode_words(model, words.distinct[chunk])
        encoded.append(to_lists(ids, lengths_to_bounds(counts)))
    ids, word_bounds = from_lists(pa.concat_arrays(encoded).take(words.codes))
    return to_lists(ids, word_bounds[words.bounds])


def decode_batch(model: PieceModel, encoded: pa.Array) -> pa.Array:
    """Decode each list of ids to text. Null and out-of-vocabulary ids are treated as the unknown piece."""
    ids, bounds = from_lists(encoded)
    ids = np.where((ids >= 0) & (ids < len(model.surfaces)), ids, model.unknown).astype(
        np.int32
    )
    data, piece_bounds = to_bytes(model.surfaces.take(ids))
    starts = piece_bounds[bounds[:-1]]
    ends = piece_bounds[bounds[1:]]
    if model.dummy_prefix:
        non_empty = starts < ends
        starts[non_empty] += model.opens_word[
            ids[np.searchsorted(piece_bounds, starts[non_empty], "right") - 1]
        ]
    return pa.array(
        [
            _decode_utf8_lenient(data[start:end].tobytes())
            for start, end in zip(starts, ends)
        ],
        pa.string(),
    )


def _decode_utf8_lenient(encoded: bytes) -> str:
    try:
        return encoded.decode()
    except UnicodeDecodeError:
        return encoded.decode(errors="surrogateescape").translate(INVALID_BYTES)


def encode_pieces(docs: DataFrame, model: PieceModel) -> DataFrame:
    """Encode each row's full text, returning ``doc_id``, ``piece_ids``, ``n_pieces`` and a ``round_trip`` flag.

    No BOS or EOS token is added. The ids decode back to the text unless it contains U+2581, which SentencePiece
    treats as a space. Null or empty text yields no pieces. Rows are encoded independently, including duplicates and
    rows with a null id, and other columns are ignored. Empty input returns no rows.
    """

    def encode(batch: pa.Array) -> list[pa.Array]:
        ids = encode_batch(model, batch)
        return [
            ids,
            pc.list_value_length(ids).cast(pa.int64()),
            pc.equal(decode_batch(model, ids), batch),
        ]

    return map_texts(
        texts(docs), encode, "piece_ids array<int>, n_pieces long, round_trip boolean"
    )


def decode_pieces(encoded: DataFrame, model: PieceModel) -> DataFrame:
    """Decode ``piece_ids``, returning ``doc_id`` and ``text``. Control pieces and null lists decode to empty text."""

    @F.arrow_udf("string")
    def decode(batch: pa.Array) -> pa.Array:
        sizes = 4 * pc.list_value_length(batch).fill_null(0).to_numpy()
        return pa.concat_arrays(
            [
                decode_batch(model, batch[chunk])
                for chunk in slices_by_size(sizes, BATCH_BYTES)
            ]
        )

    return encoded.select(
        "doc_id", decode(F.col("piece_ids").cast("array<int>")).alias("text")
    )
