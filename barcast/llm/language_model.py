"""Score texts with an n-gram model whose counts are stored in a log-frequency Bloom filter.

Texts are ASCII-lowercased, split on ASCII whitespace and terminated with an end token. Words and n-grams are
identified by 64-bit hashes. The filter stores the count of every n-gram, including singletons. Counts are discounted
at scoring time, because rare n-grams recur less often than their counts suggest.

Texts are tokenised once, in chunks. N-grams are counted per chunk and shuffled as sorted runs to the filter block that
owns their hash range. The number of blocks scales with the corpus, so the work per block stays constant. A block can
look up those same runs as soon as it is built, so training on and scoring one corpus shuffles its n-grams only once.
"""

import math
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from functools import partial, reduce
from itertools import islice
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from barcast.llm.documents import map_texts, texts, sanitized_text
from barcast.llm.log_bloom import (
    FINGERPRINT,
    LogBloom,
    keys_to_blocks,
    build_block,
    dequantise,
    block_start_key,
)
from barcast.llm.ragged import (
    lengths_to_bounds,
    from_lists,
    hash_strings,
    ngram_hashes,
    positions_in_rows,
    slices_by_size,
    row_sums,
    run_starts,
    argsort_hashes,
    split_words,
    to_binary,
    to_bytes,
    to_lists,
)
from barcast.scratch import Materializer, materialize, eager_shuffle_cleanup, workspace

ORDER = 3
# Interpolation weight of each order; the remaining probability mass comes from the next lower order.
INTERPOLATION = 0.2
# Absolute discount on the counts of multi-word n-grams. It also reduces their context's interpolation weight.
DISCOUNT = 0.75
TEXT_BYTES_PER_BLOCK = 4 * 2**20
MIN_BLOCKS, MAX_TASKS = 16, 200_000
CHUNKS_PER_LANE = 2**20
# Runs are larger than their source texts, so they are shuffled to half of the blocks at a time.
HALVES = (np.less, np.greater_equal)
BROADCAST_FILTER_BYTES = 128 * 2**20
BROADCAST_WORDS = 2**21
END = 0
EMPTY_BLOCK = bytes(8)
# Runs store one byte per count. This sentinel marks an overflow, whose value is in the ``large`` column.
LARGE = 255
# Keep Parquet row groups small: chunk and block rows are megabytes each, and readers buffer a whole row group.
LARGE_ROWS = {
    "compression": "zstd",
    "parquet.compression.codec.zstd.level": "1",
    "parquet.enable.dictionary": "false",
    "parquet.block.size": str(8 * 2**20),
    "parquet.page.size.row.check.min": "1",
}
CHUNKS = "doc_ids array<long>, learnt array<boolean>, sizes array<long>, words binary, codes binary"
RUNS = "chunk long, block int, n int, keys binary, counts binary, large array<long>"
ANSWERS = "answers array<struct<chunk: long, n: int, levels: binary>>"
BLOCKS = f"block int, bits binary, words array<long>, counts array<long>, {ANSWERS}"
PARTIAL_SCORES = "n_tokens long, score double, n_known long, log_counts double, rare_words array<long>"

# Takes an order, its n-gram keys and a mask or slice, and returns the filter levels of the selected keys.
LevelLookup = Callable[[int, np.ndarray, np.ndarray | slice], np.ndarray]


class _Tokens(NamedTuple):
    """Ragged tokens of a batch of texts, dictionary-encoded so that each ``distinct`` token is looked up once."""

    distinct: np.ndarray
    codes: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of(cls, batch: pa.Array) -> "_Tokens":
        words = split_words(pc.ascii_lower(batch))
        codes = np.insert(words.codes, words.bounds[1:], len(words.distinct))
        return cls(
            np.append(hash_strings(words.distinct), END),
            codes,
            words.bounds + np.arange(len(words.bounds)),
        )

    def ngrams(self, order: int) -> Iterator[np.ndarray]:
        return ngram_hashes(self.distinct[self.codes], order)


def _chunks(df: DataFrame) -> DataFrame:
    """Tokenise texts into one row per ``chunk`` of whole texts. Chunk ids are stable only after materialization."""
    chunk_bytes = TEXT_BYTES_PER_BLOCK

    def tokenise(batch: pa.RecordBatch) -> pa.RecordBatch:
        distinct, codes, bounds = _Tokens.of(batch["text"])
        pa.default_memory_pool().release_unused()
        doc_columns = {
            "doc_ids": batch["doc_id"],
            "learnt": batch["learnt"],
            "sizes": np.diff(bounds),
        }
        doc_columns = {
            name: to_lists(values, np.array([0, len(batch)]))
            for name, values in doc_columns.items()
        }
        # Byte-shuffle the codes: grouping bytes of equal significance improves compression.
        byte_planes = codes.astype(np.int32).view(np.uint8).reshape(-1, 4).T
        return pa.record_batch(
            {
                **doc_columns,
                "words": [distinct.tobytes()],
                "codes": [byte_planes.copy().tobytes()],
            }
        )

    def split_into_chunks(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk_slice in slices_by_size(
                pc.binary_length(batch["text"]).to_numpy(), chunk_bytes
            ):
                yield tokenise(batch[chunk_slice])

    return df.mapInArrow(split_into_chunks, CHUNKS).withColumn(
        "chunk", F.monotonically_increasing_id()
    )


def _unpack_tokens(chunk: pa.RecordBatch | pa.Table) -> _Tokens:
    words, byte_planes = (chunk[name][0].as_buffer() for name in ("words", "codes"))
    codes = (
        np.stack(tuple(np.frombuffer(byte_planes, np.uint8).reshape(4, -1)), axis=1)
        .view(np.int32)
        .ravel()
    )
    return _Tokens(
        np.frombuffer(words, np.int64),
        codes,
        lengths_to_bounds(from_lists(chunk["sizes"])[0]),
    )


def _count_chunk_ngrams(
    batches: Iterable[pa.RecordBatch], order: int, blocks: int, half: np.ufunc
) -> Iterator:
    """Yield the distinct n-grams and their training counts for each chunk, order and block in ``half``.

    Unigrams keep their full keys; higher-order n-grams keep only their fingerprints.
    """
    for chunk in (batch[i : i + 1] for batch in batches for i in range(len(batch))):
        tokens, (is_training, _) = _unpack_tokens(chunk), from_lists(chunk["learnt"])
        positions = positions_in_rows(tokens.bounds)
        held_out = ~is_training.repeat(np.diff(tokens.bounds))
        for n, ngrams in enumerate(tokens.ngrams(order), 1):
            selected = (positions >= n - 1) & half(
                ngrams, block_start_key(blocks // 2, blocks)
            )
            keys, counts = np.unique(ngrams.compress(selected), return_counts=True)
            counts -= np.bincount(
                keys.searchsorted(np.sort(ngrams.compress(selected & held_out))),
                minlength=len(keys),
            )
            block_ids = keys_to_blocks(keys, blocks).astype(np.int32)
            bounds = np.append(np.flatnonzero(run_starts(block_ids)), len(keys))
            block_ids = block_ids[bounds[:-1]]
            overflow_indices = np.flatnonzero(counts >= LARGE)
            yield pa.record_batch(
                {
                    "chunk": pa.repeat(chunk["chunk"][0], len(block_ids)),
                    "block": block_ids,
                    "n": np.full_like(block_ids, n),
                    "keys": to_binary(
                        keys if n == 1 else keys.astype(FINGERPRINT), bounds
                    ),
                    "counts": to_binary(
                        np.minimum(counts, LARGE).astype(np.uint8), bounds
                    ),
                    "large": to_lists(
                        counts[overflow_indices], overflow_indices.searchsorted(bounds)
                    ),
                }
            )


def _runs(chunks: DataFrame, order: int, blocks: int) -> list[DataFrame]:
    return [
        chunks.mapInArrow(
            partial(_count_chunk_ngrams, order=order, blocks=blocks, half=half), RUNS
        )
        for half in HALVES
    ]


class _Merged(NamedTuple):
    """A block's merged ``runs`` of one order: the distinct ``keys`` and a ragged array of their indices in the runs."""

    runs: pa.Table
    keys: np.ndarray
    places: np.ndarray
    bounds: np.ndarray

    @classmethod
    def by_order(cls, runs: pa.Table) -> Iterator["_Merged"]:
        for n in range(1, (pc.max(runs["n"]).as_py() or 1) + 1):
            group = runs.filter(pc.equal(runs["n"], n))
            keys = (
                to_bytes(group["keys"].combine_chunks())[0]
                .view(np.int64 if n == 1 else FINGERPRINT)
                .astype(np.int64)
            )
            sort_indices = argsort_hashes(keys if n == 1 else keys << 31)
            starts = np.flatnonzero(run_starts(keys := keys[sort_indices]))
            yield cls(group, keys[starts], sort_indices, np.append(starts, len(keys)))

    def counts(self) -> np.ndarray:
        counts = to_bytes(self.runs["counts"].combine_chunks())[0].astype(np.int64)
        counts[counts == LARGE] = from_lists(self.runs["large"])[0]
        return np.diff(lengths_to_bounds(counts[self.places])[self.bounds])

    def answers(self, bits: bytes) -> pa.StructArray:
        """Look up each run's levels in the block's bits. Levels follow the run's key order, so keys are omitted."""
        levels, (_, bounds) = np.empty(len(self.places), np.int8), to_bytes(
            self.runs["counts"].combine_chunks()
        )
        levels[self.places] = (
            LogBloom.join([bits])
            .levels_in_order(self.keys)
            .repeat(np.diff(self.bounds))
        )
        fields = [
            self.runs["chunk"].combine_chunks(),
            self.runs["n"].combine_chunks(),
            to_binary(levels, bounds),
        ]
        return pa.StructArray.from_arrays(fields, ["chunk", "n", "levels"])


def _build_probe_responses(merged_runs: Iterable[_Merged], bits: bytes) -> pa.ListArray:
    responses = pa.concat_arrays([merged.answers(bits) for merged in merged_runs])
    return to_lists(responses, np.array([0, len(responses)]))


def _finalize_block(runs: pa.Table, should_probe: bool) -> pa.Table:
    """Build one block's bits, its exact unigram counts and, if ``should_probe``, its probe responses for the runs."""
    merged_runs = list(_Merged.by_order(runs))
    entries = [np.array([merged.keys, merged.counts()]) for merged in merged_runs]
    bits, (words, word_counts) = build_block(*np.hstack(entries)), entries[0].compress(
        entries[0][1] > 0, axis=1
    )
    bounds = np.array([0, len(words)])
    vocabulary = {
        "words": to_lists(words, bounds),
        "counts": to_lists(word_counts, bounds),
    }
    responses = _build_probe_responses(
        merged_runs if should_probe else _Merged.by_order(runs[:0]), bits
    )
    return pa.table(
        {"block": runs["block"][:1], "bits": [bits], **vocabulary, "answers": responses}
    )


class _ProbeResult(NamedTuple):
    """The probed ``docs``, their materialized ``chunks``, and all blocks' materialized responses in ``answers``."""

    docs: DataFrame
    chunks: DataFrame
    answers: DataFrame


@dataclass(frozen=True)
class BloomModel:
    """A trained model: a materialized table with one row per block, plus totals over all blocks."""

    blocks: DataFrame
    block_count: int
    order: int
    tokens: int
    distinct_tokens: int
    filter_bytes: int
    probed: _ProbeResult | None = None

    @property
    def vocabulary(self) -> DataFrame:
        """The hash of each training ``word`` with its exact ``count``."""
        return self.blocks.select(F.inline(F.arrays_zip("words", "counts"))).toDF(
            "word", "count"
        )


def train_model(
    docs: DataFrame,
    order: int = ORDER,
    block_bytes: int = TEXT_BYTES_PER_BLOCK,
    learn_from: Column | None = None,
) -> BloomModel:
    """Count all n-grams up to ``order`` in the full texts, using one filter block per ``block_bytes`` of text.

    To score ``docs`` itself, pass a predicate that selects the training rows as ``learn_from``. Only those rows are
    counted, but levels are precomputed for all rows, so ``score_texts`` on the same ``docs`` skips probing. Levels are
    not precomputed if most of the text is held out, as that would overload the blocks.

    A null or empty text counts as one end token, duplicate rows count each time, and empty input gives an empty model.
    """
    if learn_from is None:
        df = docs.select(
            F.lit(None).cast("long").alias("doc_id"),
            F.lit(True).alias("learnt"),
            sanitized_text(),
        )
    else:
        df = texts(docs, learn_from.eqNullSafe(True).alias("learnt"))
    bytes_by_split = dict(
        df.groupBy("learnt").agg(F.sum(F.octet_length("text") + 1)).collect()
    )
    block_count = max(MIN_BLOCKS, math.ceil(bytes_by_split.get(True, 0) / block_bytes))
    should_probe = learn_from is not None and bytes_by_split.get(
        False, 0
    ) <= bytes_by_split.get(True, 0)

    def build_blocks(runs: DataFrame) -> DataFrame:
        grouped = runs.repartition(
            min(block_count // len(HALVES), MAX_TASKS), "block"
        ).groupBy("block")
        return materialize(
            grouped.applyInArrow(
                lambda group: _finalize_block(group, should_probe), BLOCKS
            ),
            **LARGE_ROWS,
        )

    with eager_shuffle_cleanup(docs.sparkSession), workspace(
        docs.sparkSession, "language-model"
    ) as checkpoint:
        materializer, input_df = (
            (materialize, df) if should_probe else (checkpoint, df.filter("learnt"))
        )
        chunks = materializer(_chunks(input_df), **LARGE_ROWS)
        blocks = reduce(
            DataFrame.union, map(build_blocks, _runs(chunks, order, block_count))
        )
    totals = (
        "aggregate(counts, 0L, (total, n) -> total + n)",
        "size(counts)",
        "length(bits)",
    )
    totals = blocks.selectExpr(
        *(f"coalesce(sum({total}), 0)" for total in totals)
    ).first()
    probe_result = (
        _ProbeResult(docs, chunks, blocks.select("block", "answers"))
        if should_probe
        else None
    )
    return BloomModel(blocks.drop("answers"), block_count, order, *totals, probe_result)


def _log_probabilities(
    tokens: _Tokens, get_levels: LevelLookup, order: int, total: int
) -> np.ndarray:
    """Return each token's log10 probability, interpolated from the highest order whose context was seen.

    An n-gram cannot be more frequent than its prefix or suffix. Applying that bound skips most probes for absent
    n-grams and removes most of the filter's false positives.
    """
    positions = positions_in_rows(tokens.bounds)
    ngrams = islice(tokens.ngrams(order), 1, None)
    counts = dequantise(get_levels(1, tokens.distinct, slice(None)))[tokens.codes]
    probs = np.minimum((counts + 1) / (total + 1), 1)
    for context_length, keys in enumerate(ngrams, 1):
        context = np.where(positions >= context_length, np.roll(counts, 1), 0)
        counts = np.minimum(context, counts)
        to_probe, seen = counts > 0, context > 0
        counts[to_probe] = np.minimum(
            counts[to_probe], dequantise(get_levels(context_length + 1, keys, to_probe))
        )
        ngram_probs = np.maximum(counts[seen] - DISCOUNT, 0) / context[seen]
        weights = 1 - DISCOUNT / context[seen]
        probs[seen] = (
            INTERPOLATION * ngram_probs + (1 - INTERPOLATION * weights) * probs[seen]
        )
    return np.log10(probs)


def _least_broadcast_count(model: BloomModel, max_words: int) -> int:
    """Return the smallest power-of-two count threshold that at most ``max_words`` words reach."""
    total_words = 0
    for level, size in sorted(
        model.vocabulary.groupBy(F.length(F.bin("count"))).count().collect(),
        reverse=True,
    ):
        total_words += size
        if total_words > max_words:
            return 2**level
    return 1


def _broadcast_words(model: BloomModel, least: int) -> Broadcast:
    """Broadcast the sorted hashes of the words seen ``least`` or more times, along with their counts."""
    frequent_words = (
        model.vocabulary.filter(F.col("count") >= least).toArrow().sort_by("word")
    )
    counts = frequent_words["count"].to_numpy().astype(np.min_scalar_type(model.tokens))
    return model.blocks.sparkSession.sparkContext.broadcast(
        (frequent_words["word"].to_numpy(), counts)
    )


def _broadcast_filter(model: BloomModel) -> LevelLookup:
    bits = dict(model.blocks.select("block", "bits").toLocalIterator())
    bloom_filter = LogBloom.join(
        [bits.pop(block, EMPTY_BLOCK) for block in range(model.block_count)]
    )
    filter_broadcast = model.blocks.sparkSession.sparkContext.broadcast(
        tuple(bloom_filter)
    )
    return lambda _, keys, selection: LogBloom(*filter_broadcast.value).levels(
        keys[selection]
    )


def _probe_blocks(
    docs: DataFrame, model: BloomModel, checkpoint: Materializer
) -> _ProbeResult:
    """Shuffle each chunk's distinct n-grams to the blocks that own them and look up their levels.

    If a block would receive probes from too many chunks, it is replicated across several salt values (``lane``).
    """
    chunks = checkpoint(
        _chunks(texts(docs, F.lit(False).alias("learnt"))), **LARGE_ROWS
    )
    salt_count = max(
        math.ceil(chunks.count() / min(model.block_count, CHUNKS_PER_LANE)), 1
    )
    bits = model.blocks.select(
        "block",
        "bits",
        F.explode(F.sequence(F.lit(0), F.lit(salt_count - 1))).alias("lane"),
    )

    def probe_block(runs: pa.Table, block: pa.Table) -> pa.Table:
        (block_bits,) = block["bits"].to_pylist() or [EMPTY_BLOCK]
        return pa.table(
            {
                "block": runs["block"][:1],
                "answers": _build_probe_responses(_Merged.by_order(runs), block_bits)[
                    : len(runs)
                ],
            }
        )

    def probe_half(runs: DataFrame, in_half: Column) -> DataFrame:
        runs = runs.withColumn(
            "lane", F.pmod(F.hash("chunk"), F.lit(salt_count))
        ).groupBy("block", "lane")
        cogrouped = runs.cogroup(bits.filter(in_half).groupBy("block", "lane"))
        return checkpoint(
            cogrouped.applyInArrow(probe_block, f"block int, {ANSWERS}"), **LARGE_ROWS
        )

    in_lower_half = F.col("block") < model.block_count // 2
    response_dfs = map(
        probe_half,
        _runs(chunks, model.order, model.block_count),
        (in_lower_half, ~in_lower_half),
    )
    return _ProbeResult(docs, chunks, reduce(DataFrame.union, response_dfs))


def _score_probed(
    probe_result: _ProbeResult, score: Callable[[_Tokens, LevelLookup], list]
) -> DataFrame:
    """Score each chunk from its probe responses, whose levels follow the order of the chunk's sorted keys."""
    schema = StructType.fromDDL(f"doc_id long, {PARTIAL_SCORES}")

    def score_chunk(chunk: pa.Table, responses: pa.Table) -> pa.Table:
        tokens, responses = _unpack_tokens(chunk), responses.sort_by("block")
        positions = positions_in_rows(tokens.bounds)

        def get_levels(
            n: int, keys: np.ndarray, selection: np.ndarray | slice
        ) -> np.ndarray:
            probed_levels, _ = to_bytes(
                responses["levels"].filter(pc.equal(responses["n"], n)).combine_chunks()
            )
            indices = (
                np.arange(len(keys)) if n == 1 else np.flatnonzero(positions >= n - 1)
            )
            levels = np.zeros(len(keys), np.uint8)
            indices = indices[argsort_hashes(keys[indices])]
            levels[indices] = probed_levels[np.cumsum(run_starts(keys[indices])) - 1]
            return levels[selection]

        return pa.table(
            [pc.list_flatten(chunk["doc_ids"]), *score(tokens, get_levels)],
            schema.names,
        )

    responses = probe_result.answers.select("block", F.inline("answers"))
    return (
        probe_result.chunks.groupBy("chunk")
        .cogroup(responses.groupBy("chunk"))
        .applyInArrow(score_chunk, schema)
    )


def _look_up(
    sorted_keys: np.ndarray, values: np.ndarray, keys: np.ndarray
) -> np.ndarray:
    """Return the value for each key, or 0 if the key is not in ``sorted_keys``."""
    if not len(sorted_keys):
        return np.zeros(len(keys), np.int64)
    # Search in ascending key order for better cache locality.
    sort_indices = argsort_hashes(keys)
    positions = np.empty(len(keys), np.int64)
    positions[sort_indices] = np.minimum(
        np.searchsorted(sorted_keys, keys[sort_indices]), len(sorted_keys) - 1
    )
    return np.where(
        sorted_keys[positions] == keys, values[positions].astype(np.int64), 0
    )


def score_texts(
    docs: DataFrame,
    model: BloomModel,
    max_filter_bytes: int = BROADCAST_FILTER_BYTES,
    max_words: int = BROADCAST_WORDS,
) -> DataFrame:
    """Return ``doc_id``, ``n_tokens``, ``n_known``, ``base_score``, ``score`` and ``perplexity`` for every row.

    ``score`` is the model's log10 probability of the full text. ``base_score`` is the same under an exact unigram
    model with add-one smoothing, a baseline independent of the filter. ``n_known`` counts the tokens seen in training.

    Levels precomputed by ``train_model`` with ``learn_from`` are reused for the same ``docs``. Otherwise, a filter of
    up to ``max_filter_bytes`` is broadcast, while a larger one stays partitioned and probes are shuffled to it. Exact
    counts are broadcast for at most the ``max_words`` most frequent words and joined for the rest. All strategies give
    the same results. A null or empty text is one end token. Rows are scored independently, including duplicates and
    null ids, and other columns are ignored. Empty input returns no rows, and an empty model scores everything 0.
    """
    order = model.order
    total = model.tokens + model.distinct_tokens
    min_count = _least_broadcast_count(model, max_words)
    frequent_words = _broadcast_words(model, min_count)

    def score(tokens: _Tokens, get_levels: LevelLookup) -> list:
        distinct, codes, bounds = tokens
        counts = _look_up(*frequent_words.value, distinct)
        is_known = (counts > 0)[codes]
        token_metrics = (
            _log_probabilities(tokens, get_levels, order, total),
            is_known,
            np.log10(counts + 1)[codes],
        )
        is_rare = ~is_known & (min_count > 1)
        rare_words = to_lists(
            distinct[codes[is_rare]], lengths_to_bounds(row_sums(is_rare, bounds))
        )
        return [
            np.diff(bounds),
            *(row_sums(values, bounds) for values in token_metrics),
            rare_words,
        ]

    with eager_shuffle_cleanup(docs.sparkSession), workspace(
        docs.sparkSession, "language-model"
    ) as checkpoint:
        if model.probed and model.probed.docs is docs:
            scores = _score_probed(model.probed, score)
        elif model.filter_bytes <= max_filter_bytes:
            get_levels = _broadcast_filter(model)
            scores = map_texts(
                texts(docs),
                lambda batch: score(_Tokens.of(batch), get_levels),
                PARTIAL_SCORES,
            )
        else:
            scores = _score_probed(_probe_blocks(docs, model, checkpoint), score)
        scores = checkpoint(scores.withColumn("row", F.monotonically_increasing_id()))
        return materialize(_with_rare_words(scores, model, min_count))


def _with_rare_words(scores: DataFrame, model: BloomModel, least: int) -> DataFrame:
    """Finalize the scores by joining in the exact counts of words below the broadcast threshold."""
    rare_df = scores.select("row", F.explode("rare_words").alias("word"))
    rare_df = rare_df.join(
        model.vocabulary.filter(F.col("count") < least), "word"
    ).groupBy("row")
    rare_df = rare_df.agg(
        F.count("*").alias("rare_known"),
        F.sum(F.log10(F.col("count") + 1)).alias("rare_log_counts"),
    )
    log_denominator = math.log10(model.tokens + model.distinct_tokens + 1)
    return scores.join(rare_df, "row", "left").select(
        "doc_id",
        "n_tokens",
        (F.col("n_known") + F.zeroifnull("rare_known")).alias("n_known"),
        (
            F.col("log_counts")
            + F.zeroifnull("rare_log_counts")
            - F.col("n_tokens") * log_denominator
        ).alias("base_score"),
        "score",
        F.pow(10, -F.col("score") / F.col("n_tokens")).alias("perplexity"),
    )
