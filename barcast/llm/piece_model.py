"""Load a SentencePiece model file into the arrays used for encoding and decoding."""

import struct
from collections import defaultdict
from dataclasses import dataclass
from itertools import pairwise
from pathlib import Path

import numpy as np
import pandas as pd
import pyarrow as pa

from barcast.llm.ragged import lengths_to_bounds

# Constants from the SentencePiece file format: piece types, model types, and the space and unknown-token markers.
NORMAL, UNKNOWN, CONTROL, BYTE = 1, 2, 3, 6
UNIGRAM, BPE = 1, 2
SPACE_MARK, UNKNOWN_SURFACE = "▁", " ⁇ "
NO_MERGE_RANK = np.iinfo(np.int32).max


def _fields(message: bytes) -> dict[int, list]:
    """Parse a protobuf message into values by field number. Varints become integers; everything else stays bytes."""
    fields, offset = defaultdict(list), 0

    def read_varint() -> int:
        nonlocal offset
        byte, offset = message[offset], offset + 1
        return byte if byte < 128 else byte - 128 + 128 * read_varint()

    while offset < len(message):
        field_number, wire_type = divmod(read_varint(), 8)
        if wire_type == 0:
            fields[field_number].append(read_varint())
        else:
            size = read_varint() if wire_type == 2 else {1: 8, 5: 4}[wire_type]
            fields[field_number].append(message[offset : offset + size])
            offset += size
    return fields


def _parse_settings(message: bytes) -> dict:
    return {
        field_number: values[-1] for field_number, values in _fields(message).items()
    }


def _merge_history(
    piece: str, vocab: dict[str, int], ranks: list[int]
) -> list[tuple[int, int, int]]:
    """Run BPE on a piece's text and return (first symbol id, last symbol id, next merge rank) for each stage."""
    symbols, stages = list(piece), []
    while True:
        merges = [
            (ranks[vocab[a + b]], pos)
            for pos, (a, b) in enumerate(pairwise(symbols))
            if a + b in vocab
        ]
        rank, pos = min(merges, default=(NO_MERGE_RANK, 0))
        stages.append((vocab[symbols[0]], vocab[symbols[-1]], rank))
        if not merges:
            return stages
        symbols[pos : pos + 2] = [symbols[pos] + symbols[pos + 1]]


@dataclass(frozen=True)
class MergeRules:
    """Lookup tables for checking whether two pieces can be adjacent in a BPE encoding.

    A sequence of pieces is the BPE encoding of its text if and only if every adjacent pair is the encoding of its
    own text (Berglund and van der Merwe, 2023). This reduces BPE merging to a path search.
    """

    first_stage: np.ndarray
    stages: np.ndarray
    pairs: pd.Index
    pair_ranks: np.ndarray

    @classmethod
    def derive(cls, vocab: dict[str, int], scores: np.ndarray) -> "MergeRules":
        """Build the merge rules for a vocabulary, ranking merges by descending score."""
        ranks = np.unique(-scores, return_inverse=True)[1].tolist()
        histories = [
            [(piece_id, piece_id, NO_MERGE_RANK)] for piece_id in range(len(scores))
        ]
        merges = {}
        for piece, piece_id in vocab.items():
            histories[piece_id] = _merge_history(piece, vocab, ranks)
            splits = ((piece[:pos], piece[pos:]) for pos in range(1, len(piece)))
            merges |= {
                vocab[a] << 32 | vocab[b]: ranks[piece_id]
                for a, b in splits
                if a in vocab and b in vocab
            }
        stages = np.array(
            [stage for history in histories for stage in history], np.int32
        )
        first_stage = lengths_to_bounds([len(history) for history in histories])
        return cls(
            first_stage,
            stages,
            pd.Index(list(merges), np.int64),
            np.array([*merges.values(), NO_MERGE_RANK]),
        )

    def reachable(self) -> np.ndarray:
        """Return a mask of the pieces that BPE produces from their own text. Others never occur in an encoding."""
        return self.stages[self.first_stage[1:] - 1, 0] == np.arange(
            len(self.first_stage) - 1
        )

    def compatible(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return a mask of the pairs in which both pieces form before any merge across their boundary applies."""
        codes, pairs = pd.factorize(left.astype(np.int64) << 32 | right)
        is_compatible = np.ones(len(pairs), bool)
        active = np.arange(len(pairs))
        left = self.first_stage[pairs >> 32]
        right = self.first_stage[pairs & 0xFFFFFFFF]
        first, last, ranks = self.stages.T
        while len(active):
            cross_rank = self.pair_ranks[
                self.pairs.get_indexer(last[left].astype(np.int64) << 32 | first[right])
            ]
            merged = (cross_rank < ranks[left]) & (cross_rank <= ranks[right])
            is_compatible[active[merged]] = False
            pending = ~merged & (np.minimum(ranks[left], ranks[right]) < NO_MERGE_RANK)
            step_left = ranks[left] <= ranks[right]
            active = active[pending]
            left = (left + step_left)[pending]
            right = (right + ~step_left)[pending]
        return is_compatible[codes]


@dataclass(frozen=True)
class PieceModel:
    """A SentencePiece vocabulary indexed by piece id. ``spellings`` holds each piece as single-character piece ids."""

    unknown: int
    dummy_prefix: bool
    character_ids: np.ndarray
    byte_ids: np.ndarray
    spellings: np.ndarray
    lengths: np.ndarray
    scores: np.ndarray
    surfaces: pa.Array
    opens_word: np.ndarray
    merge_rules: MergeRules | None

    @classmethod
    def load(cls, path: str) -> "PieceModel":
        """Load a lossless BPE or unigram model. It must use byte fallback and must not normalise its input."""
        proto = _fields(Path(path).read_bytes())
        trainer = _parse_settings(b"".join(proto[2]))
        normalizer = _parse_settings(b"".join(proto[3]))
        entries = [_parse_settings(entry) for entry in proto[1]]
        tokens = [entry[1].decode() for entry in entries]
        piece_types = [entry.get(3, NORMAL) for entry in entries]
        scores = np.array(
            [struct.unpack("<f", entry.get(2, bytes(4)))[0] for entry in entries]
        )
        vocab = {
            token.replace(SPACE_MARK, " "): i
            for i, token in enumerate(tokens)
            if piece_types[i] == NORMAL
        }
        _check_supported(trainer, normalizer, piece_types, vocab)

        unk_id = piece_types.index(UNKNOWN)
        chars = {ord(piece): i for piece, i in vocab.items() if len(piece) == 1}
        character_ids = np.full(max(chars) + 2, unk_id, np.int32)
        character_ids[list(chars)] = list(chars.values())
        spellings = np.zeros((len(tokens), max(map(len, vocab))), np.int32)
        lengths = np.zeros(len(tokens), np.int32)
        surfaces = [
            UNKNOWN_SURFACE.encode() if piece_type == UNKNOWN else b""
            for piece_type in piece_types
        ]
        for piece, i in vocab.items():
            spellings[i, : len(piece)], lengths[i], surfaces[i] = (
                [vocab[c] for c in piece],
                len(piece),
                piece.encode(),
            )
        byte_ids = np.array(
            [tokens.index(f"<0x{byte:02X}>") for byte in range(256)], np.int32
        )
        for byte, i in enumerate(byte_ids):
            surfaces[i] = bytes([byte])
        rules = (
            MergeRules.derive(vocab, scores) if trainer.get(3, UNIGRAM) == BPE else None
        )
        return cls(
            unknown=unk_id,
            dummy_prefix=bool(normalizer.get(3, True)),
            character_ids=character_ids,
            byte_ids=byte_ids,
            spellings=spellings,
            lengths=lengths * rules.reachable() if rules else lengths,
            scores=scores,
            surfaces=pa.array(surfaces, pa.large_binary()),
            opens_word=np.array([token.startswith(SPACE_MARK) for token in tokens]),
            merge_rules=rules,
        )


def _check_supported(
    trainer: dict, normalizer: dict, piece_types: list[int], vocab: dict[str, int]
) -> None:
    checks = {
        "is neither BPE nor unigram": trainer.get(3, UNIGRAM) not in (UNIGRAM, BPE),
        "has no byte fallback": piece_types.count(BYTE) != 256,
        "has user-defined or unused pieces": not {
            NORMAL,
            UNKNOWN,
            CONTROL,
            BYTE,
        }.issuperset(piece_types),
        "normalises characters": normalizer.get(2),
        "removes extra white space": normalizer.get(4, True),
        "has pieces that span words": any(" " in piece.lstrip(" ") for piece in vocab),
        "has pieces with unknown characters": any(
            char not in vocab for char in set("".join(vocab))
        ),
    }
    for reason, failed in checks.items():
        if failed:
            raise ValueError(f"the model {reason}, which is not supported")
