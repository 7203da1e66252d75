"""Byte-level BPE token counting using vectorized merges over ragged arrays.

Each task stores the pre-tokens of a batch of texts in one flat array. Each iteration merges the lowest-ranked pair
of every pre-token at once, until no merges apply. The remaining symbols are the tokens. No shuffle is required.
"""

import json
from dataclasses import dataclass
from pathlib import Path

import numpy as np
import pandas as pd
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers.pre_tokenizers import ByteLevel

from barcast.llm.documents import map_texts, texts
from barcast.llm.ragged import lengths_to_bounds, split_at_offsets, row_sums, to_bytes

CONTEXT_TOKENS = 1024
# Byte-level BPE pre-tokens: contractions, then runs of letters, digits or symbols with an optional leading space.
PRE_TOKEN_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
# UTF-8 lead bytes of non-ASCII whitespace.
MULTIBYTE_SPACE_LEAD_BYTES = (0xC2, 0xE1, 0xE2, 0xE3)
# From this code point on, regex engines classify letters differently because their Unicode versions differ.
UNRESOLVED_MARKER = "\u0500"
NO_MERGE = np.iinfo(np.int32).max


def _bytes_to_unicode() -> list[str]:
    """Map each byte to its vocabulary character: itself if visible, else the next unused code point from U+0100."""
    remapped = [
        byte for byte in range(256) if not chr(byte).isprintable() or chr(byte) == " "
    ]
    return [
        chr(256 + remapped.index(byte)) if byte in remapped else chr(byte)
        for byte in range(256)
    ]


def _check_supported(spec: dict) -> None:
    model = spec["model"]
    splitter = spec.get("pre_tokenizer") or {}
    model_ok = model.get("type") == "BPE" and not any(
        model.get(option)
        for option in (
            "dropout",
            "continuing_subword_prefix",
            "end_of_word_suffix",
            "ignore_merges",
        )
    )
    splitter_ok = (
        splitter.get("type") == "ByteLevel"
        and splitter["use_regex"]
        and not splitter["add_prefix_space"]
    )
    special_tokens_ok = not any(
        token["single_word"]
        or token["lstrip"]
        or token["rstrip"]
        or " " in token["content"]
        for token in spec["added_tokens"]
    )
    if spec.get("normalizer") or not (model_ok and splitter_ok and special_tokens_ok):
        raise ValueError(
            "only plain byte-level BPE without a normaliser or a prefix space is supported"
        )


@dataclass(frozen=True)
class ByteBpe:
    """Array-backed BPE vocabulary: the symbol ID of each byte, plus merge pairs and their results indexed by rank."""

    byte_symbols: np.ndarray
    pairs: pd.Index
    merged: np.ndarray
    specials: tuple[str, ...]

    @classmethod
    def load(cls, path: str) -> "ByteBpe":
        """Load a ``tokenizers`` JSON file. Executors receive the arrays and do not need access to the file."""
        spec = json.loads(Path(path).read_text(encoding="utf-8"))
        _check_supported(spec)
        vocab = spec["model"]["vocab"]
        merges = [
            merge.split(" ") if isinstance(merge, str) else merge
            for merge in spec["model"]["merges"]
        ]
        return cls(
            byte_symbols=np.array(
                [vocab[char] for char in _bytes_to_unicode()], np.int32
            ),
            pairs=pd.Index(
                [vocab[left] << 32 | vocab[right] for left, right in merges], np.int64
            ),
            merged=np.array([vocab[left + right] for left, right in merges], np.int32),
            specials=tuple(
                sorted(
                    (token["content"] for token in spec["added_tokens"]),
                    key=len,
                    reverse=True,
                )
            ),
        )

    def count(self, batch: pa.Array) -> np.ndarray:
        """Return the token count of each text. Each distinct word in the batch is tokenized only once."""
        data, bounds = to_bytes(batch)
        words = split_at_offsets(data, bounds, self._safe_cuts(data))
        pre_tokens, pre_token_counts, special_counts = self._pre_tokenize(
            words.distinct.to_numpy(zero_copy_only=False)
        )
        pre_token_bytes, byte_bounds = to_bytes(pa.array(pre_tokens, pa.large_string()))
        token_counts = self._surviving_symbols(
            self.byte_symbols[pre_token_bytes], np.diff(byte_bounds)
        )
        tokens_per_word = (
            row_sums(token_counts, lengths_to_bounds(pre_token_counts)) + special_counts
        )
        return row_sums(tokens_per_word[words.codes], words.bounds)

    def _safe_cuts(self, data: np.ndarray) -> np.ndarray:
        """Find the spaces that always start a pre-token: those followed by a visible, non-special character."""
        is_safe_byte = np.arange(256) > ord(" ")
        is_safe_byte[
            [
                *MULTIBYTE_SPACE_LEAD_BYTES,
                *(special.encode()[0] for special in self.specials),
            ]
        ] = False
        space_offsets = np.flatnonzero(data[:-1] == ord(" "))
        return space_offsets[is_safe_byte[data[space_offsets + 1]]]

    def _pre_tokenize(
        self, words: np.ndarray
    ) -> tuple[list[str], np.ndarray, np.ndarray]:
        """Return all pre-tokens, along with the pre-token count and special token count of each word."""
        find_pre_tokens = regex.compile(PRE_TOKEN_PATTERN).findall
        splitter = ByteLevel(add_prefix_space=False)
        split_on_specials = regex.compile(
            "|".join(map(regex.escape, self.specials)) or "(?!)"
        ).split
        pre_tokens, bounds, special_counts = [], [0], []
        for word in words:
            parts = split_on_specials(word)
            for part in parts:
                if part.isascii() or max(part) < UNRESOLVED_MARKER:
                    pre_tokens += find_pre_tokens(part)
                else:
                    pre_tokens += (
                        part[start:end]
                        for _, (start, end) in splitter.pre_tokenize_str(part)
                    )
            bounds.append(len(pre_tokens))
            special_counts.append(len(parts) - 1)
        return pre_tokens, np.diff(bounds), np.array(special_counts, np.int64)

    def _ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        ranks = self.pairs.get_indexer(left.astype(np.int64) << 32 | right)
        return np.where(ranks < 0, NO_MERGE, ranks).astype(np.int32)

    def _surviving_symbols(
        self, symbols: np.ndarray, lengths: np.ndarray
    ) -> np.ndarray:
        """Apply BPE merges until none remain and return the token count of each sequence.

        Each sequence ends with a sentinel that never merges. ``ranks[i]`` is the merge rank of symbols ``i, i + 1``.
        """
        token_counts = np.zeros(len(lengths), np.int64)
        active = np.arange(len(lengths))
        symbols = np.insert(symbols, np.cumsum(lengths), -1)
        lengths = lengths + 1
        ranks = self._ranks(symbols, np.roll(symbols, -1))
        while len(active):
            bounds = lengths_to_bounds(lengths)
            min_ranks = np.minimum.reduceat(ranks, bounds[:-1])
            can_merge = min_ranks < NO_MERGE
            token_counts[active[~can_merge]] = lengths[~can_merge] - 1
            pair_idx = _select_non_overlapping_pairs(
                np.flatnonzero(
                    ranks == np.repeat(np.where(can_merge, min_ranks, -1), lengths)
                )
            )
            symbols[pair_idx] = self.merged[ranks[pair_idx]]
            ranks[pair_idx] = -1
            keep_mask = np.repeat(can_merge, lengths)
            keep_mask[pair_idx + 1] = False
            symbols = symbols[keep_mask]
            ranks = ranks[keep_mask]
            active = active[can_merge]
            lengths = (lengths - np.diff(np.searchsorted(pair_idx, bounds)))[can_merge]
            merged_idx = np.flatnonzero(ranks < 0)
            for idx in (merged_idx, merged_idx - 1):
                ranks[idx] = self._ranks(symbols[idx], symbols[idx + 1])
        return token_counts


def _select_non_overlapping_pairs(positions: np.ndarray) -> np.ndarray:
    """Keep every other pair in each overlapping run (e.g. a repeated character), starting with the first."""
    is_run_start = np.diff(positions, prepend=-2) > 1
    run_start = np.maximum.accumulate(np.where(is_run_start, positions, 0))
    return positions[(positions - run_start) % 2 == 0]


def count_tokens(
    docs: DataFrame, vocabulary: ByteBpe, limit: int = CONTEXT_TOKENS
) -> DataFrame:
    """Return ``doc_id``, ``n_bytes``, ``n_tokens`` and ``over_limit`` for the full text of each row.

    No BOS or EOS tokens are added, and a special token within a text counts as one token. Null or empty texts have
    zero bytes and tokens. Each row is counted independently, including duplicates and null IDs, and other columns
    are ignored. Empty input returns no rows.
    """
    text_df = texts(docs).withColumn("n_bytes", F.octet_length("text").cast("long"))
    counts_df = map_texts(
        text_df, lambda batch: [vocabulary.count(batch)], "n_tokens long"
    )
    return counts_df.withColumn("over_limit", F.col("n_tokens") > limit)
