"""Task-local ragged arrays, stored as flat values and bounds: row ``i`` is ``values[bounds[i]:bounds[i + 1]]``."""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash


def lengths_to_bounds(lengths: np.ndarray) -> np.ndarray:
    """Convert row lengths to row bounds (cumulative offsets)."""
    return np.concatenate(([0], np.cumsum(lengths, dtype=np.int64)))


def row_indices(bounds: np.ndarray) -> np.ndarray:
    """Return the row index of each value."""
    return np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))


def row_sums(values: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Sum the values in each row. Empty rows sum to zero."""
    sums = np.zeros(len(bounds) - 1, np.result_type(values, np.int64))
    non_empty = np.diff(bounds) > 0
    sums[non_empty] = np.add.reduceat(values, bounds[:-1][non_empty], dtype=sums.dtype)
    return sums


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate ``range(start, start + length)`` for each start and length."""
    bounds = lengths_to_bounds(lengths)
    return np.repeat(starts - bounds[:-1], lengths) + np.arange(bounds[-1])


def run_starts(values: np.ndarray) -> np.ndarray:
    """Return a mask marking the start of each run of equal values."""
    is_start = np.ones(len(values), bool)
    is_start[1:] = values[1:] != values[:-1]
    return is_start


def argsort_hashes(hashes: np.ndarray) -> np.ndarray:
    """Argsort 64-bit hashes. Indices are packed into the low bits because ``sort`` is much faster than ``argsort``."""
    index_mask = 2 ** len(hashes).bit_length() - 1
    approx_order = np.sort(hashes & ~index_mask | np.arange(len(hashes))) & index_mask
    return approx_order[np.argsort(hashes[approx_order], kind="stable")]


def slices_by_size(sizes: np.ndarray, limit: int) -> Iterator[slice]:
    """Yield consecutive slices with a total size of at most ``limit``. An oversized item gets its own slice."""
    bounds, start = lengths_to_bounds(sizes), 0
    while start < len(sizes):
        stop = max(
            start + 1, int(np.searchsorted(bounds, bounds[start] + limit, "right")) - 1
        )
        yield slice(start, stop)
        start = stop


def to_lists(values: np.ndarray, bounds: np.ndarray) -> pa.ListArray:
    """Convert a ragged array to an Arrow list array."""
    return pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), values)


def to_binary(values: np.ndarray, bounds: np.ndarray) -> pa.BinaryArray:
    """Convert a ragged array to an Arrow binary array, which Spark transfers much faster than lists."""
    buffers = [
        None,
        pa.py_buffer(bounds.astype(np.int64) * values.itemsize),
        pa.py_buffer(values),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(bounds) - 1, buffers).cast(
        pa.binary()
    )


def from_lists(lists: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """Convert an Arrow list array to values and bounds. Null lists become empty rows."""
    lengths = pc.list_value_length(lists).fill_null(0).to_numpy()
    return pc.list_flatten(lists).to_numpy(zero_copy_only=False), lengths_to_bounds(
        lengths
    )


def to_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the flat UTF-8 bytes and row bounds of ``texts``, which must not contain nulls."""
    texts = texts.cast(pa.large_binary())
    _, offsets, data = texts.buffers()
    bounds = np.frombuffer(offsets, np.int64)[
        texts.offset : texts.offset + len(texts) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[bounds[0] : bounds[-1]],
        bounds - bounds[0],
    )


def mix64(values: np.ndarray) -> np.ndarray:
    """Mix 64-bit integers with the bijective SplitMix64 finaliser."""
    mixed = values.view(np.uint64) + np.uint64(0x9E3779B97F4A7C15)
    mixed ^= mixed >> 30
    mixed *= np.uint64(0xBF58476D1CE4E5B9)
    mixed ^= mixed >> 27
    mixed *= np.uint64(0x94D049BB133111EB)
    mixed ^= mixed >> 31
    return mixed.view(values.dtype)


def hash_strings(strings: pa.Array) -> np.ndarray:
    """Return a 64-bit hash of each string."""
    encoded = strings.cast(pa.large_binary()).to_numpy(zero_copy_only=False)
    return np.fromiter(
        map(xxhash.xxh3_64_intdigest, encoded), np.uint64, len(encoded)
    ).view(np.int64)


class Words(NamedTuple):
    """The words in a batch of texts, dictionary-encoded so that each distinct word is processed only once."""

    distinct: pa.Array
    codes: np.ndarray
    bounds: np.ndarray

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each word, in text order."""
        return hash_strings(self.distinct)[self.codes]


def split_words(texts: pa.Array) -> Words:
    """Split texts on ASCII whitespace, dropping empty tokens."""
    token_lists = pc.ascii_split_whitespace(texts)
    tokens = token_lists.flatten()
    non_empty = pc.binary_length(tokens).to_numpy() > 0
    encoded = tokens.filter(non_empty).dictionary_encode()
    counts = row_sums(
        non_empty, lengths_to_bounds(pc.list_value_length(token_lists).to_numpy())
    )
    return Words(
        encoded.dictionary, encoded.indices.to_numpy(), lengths_to_bounds(counts)
    )


def split_at_offsets(
    data: np.ndarray, bounds: np.ndarray, offsets: np.ndarray
) -> Words:
    """Split UTF-8 data into segments at each text boundary and at the given byte ``offsets``."""
    is_start = np.zeros(len(data) + 1, bool)
    is_start[offsets] = is_start[bounds] = True
    starts = np.flatnonzero(is_start)
    segments = pa.LargeStringArray.from_buffers(
        len(starts) - 1, pa.py_buffer(starts), pa.py_buffer(data)
    )
    encoded = segments.dictionary_encode()
    return Words(
        encoded.dictionary, encoded.indices.to_numpy(), np.searchsorted(starts, bounds)
    )


def ngram_hashes(hashes: np.ndarray, order: int) -> Iterator[np.ndarray]:
    """Yield hashes of the n-grams ending at each word, for n from 1 to ``order``. Row boundaries are ignored."""
    ngrams = hashes
    yield ngrams
    for _ in range(order - 1):
        ngrams = mix64(mix64(np.roll(ngrams, 1)) + hashes)
        yield ngrams


def positions_in_rows(bounds: np.ndarray) -> np.ndarray:
    """Return the zero-based position of each value within its row."""
    return np.arange(bounds[-1]) - np.repeat(bounds[:-1], np.diff(bounds))
