import math
import time
import zlib
from collections import Counter
from pathlib import Path

import numpy as np
import pytest
from pyspark.sql import functions as F

from barcast.llm import language_model, queries
from barcast.llm.language_model import (
    DISCOUNT,
    INTERPOLATION,
    ORDER,
    score_texts,
    train_model,
)
from barcast.llm.log_bloom import LogBloom, keys_to_blocks, build_block
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    documents,
    to_sorted_tuples,
    generate_text,
    split_words,
)
from tests.support import assert_same_rows, collect_rows

TRAINING_ROWS = [
    (n, f"The cat sat on the mat {generate_text(n, 30, 40)}") for n in range(60)
] + EDGE_CASE_ROWS
SCORING_ROWS = [
    *TRAINING_ROWS,
    (200, "the cat sat on the mat"),
    (201, "mat the on sat cat the"),
    (202, "never seen"),
]


def _tokenize(text):
    return [*split_words(text), None]


def _compute_baseline_scores(training_rows, scoring_rows):
    counts = Counter(token for _, text in training_rows for token in _tokenize(text))
    denominator = counts.total() + len(counts) + 1
    return [
        {
            "doc_id": doc_id,
            "n_tokens": len(_tokenize(text)),
            "n_known": sum(token in counts for token in _tokenize(text)),
            "base_score": sum(
                math.log10((counts[token] + 1) / denominator)
                for token in _tokenize(text)
            ),
        }
        for doc_id, text in scoring_rows
    ]


def _compute_exact_scores(training_rows, texts):
    sequences = [_tokenize(text) for _, text in training_rows]
    ngram_counts = Counter(
        tuple(s[i : i + n])
        for s in sequences
        for n in range(1, ORDER + 1)
        for i in range(len(s) - n + 1)
    )
    total = sum(map(len, sequences)) + sum(len(ngram) == 1 for ngram in ngram_counts)

    def quantized_count(ngram):
        level = ngram_counts[tuple(ngram)].bit_length()
        return math.sqrt(2 ** (level - 1) * (2**level - 1))

    def probability(ngram):
        if len(ngram) == 1:
            return (quantized_count(ngram) + 1) / (total + 1)
        discounted_prob, retained_mass = (
            max(quantized_count(part) - DISCOUNT, 0)
            / (quantized_count(ngram[:-1]) or 1)
            for part in (ngram, ngram[:-1])
        )
        return INTERPOLATION * discounted_prob + (
            1 - INTERPOLATION * retained_mass
        ) * probability(ngram[1:])

    return [
        sum(math.log10(probability(s[: i + 1][-ORDER:])) for i in range(len(s)))
        for s in map(_tokenize, texts)
    ]


@pytest.fixture(scope="module")
def model(spark):
    return train_model(documents(spark, TRAINING_ROWS))


@pytest.fixture(scope="module")
def scores(spark, model):
    return score_texts(documents(spark, SCORING_ROWS), model)


def test_bloom_filter_never_underestimates_and_rarely_overestimates():
    rng = np.random.default_rng(0)
    keys = rng.integers(-(2**63), 2**63, 40_000)
    counts = rng.zipf(1.5, 40_000) % 2**40 - 1
    blocks = [
        build_block(
            keys[keys_to_blocks(keys, 5) == n], counts[keys_to_blocks(keys, 5) == n]
        )
        for n in range(5)
    ]
    error = LogBloom.join(blocks).levels(keys) - [
        int(count).bit_length() for count in counts
    ]
    assert error.min() == 0 and (error > 0).mean() < 0.006


def test_baseline_scores_match_reference(scores):
    assert_same_rows(
        scores.drop("score", "perplexity"),
        _compute_baseline_scores(TRAINING_ROWS, SCORING_ROWS),
    )


def test_scores_match_quantized_reference_except_for_rare_filter_errors(scores):
    actual = dict(to_sorted_tuples(scores, "doc_id", "score"))
    expected = _compute_exact_scores(
        TRAINING_ROWS, [text for _, text in TRAINING_ROWS[:60]]
    )
    errors = np.abs([actual[doc_id] - score for doc_id, score in enumerate(expected)])
    assert np.median(errors) < 1e-9 and errors.mean() < 0.2
    assert actual[200] > actual[201] + 5


def test_singleton_ngrams_increase_score(spark):
    singleton_model = train_model(
        documents(
            spark,
            [(1, "red fox runs"), (2, "old fox naps"), (3, generate_text(3, 2000))],
        )
    )
    texts = ["red", "blue", "red fox", "fox red", "red fox runs", "red fox naps"]
    scored = to_sorted_tuples(
        score_texts(documents(spark, enumerate(texts)), singleton_model),
        "doc_id",
        "score",
    )
    unigram, unseen_unigram, bigram, unseen_bigram, trigram, unseen_trigram = (
        score for _, score in scored
    )
    assert (
        unigram > unseen_unigram and bigram > unseen_bigram and trigram > unseen_trigram
    )


@pytest.mark.parametrize("chunk_bytes", [2**15, 2**22])
def test_scores_are_unchanged_when_model_is_too_large_to_broadcast(
    spark, model, scores, monkeypatch, chunk_bytes
):
    monkeypatch.setattr(language_model, "TEXT_BYTES_PER_BLOCK", chunk_bytes)
    assert_same_rows(
        score_texts(
            documents(spark, SCORING_ROWS), model, max_filter_bytes=0, max_words=3
        ),
        scores,
    )


def test_scoring_the_training_corpus_reuses_runs_from_training(
    spark, model, scores, monkeypatch
):
    monkeypatch.setattr(language_model, "TEXT_BYTES_PER_BLOCK", 2**10)
    docs = documents(spark, SCORING_ROWS)
    corpus_model = train_model(
        docs, learn_from=F.expr("doc_id is null or doc_id not in (200, 201, 202)")
    )
    assert to_sorted_tuples(
        corpus_model.vocabulary, "word", "count"
    ) == to_sorted_tuples(model.vocabulary, "word", "count")
    for name in ("_runs", "_chunks", "_broadcast_filter"):
        monkeypatch.delattr(language_model, name)
    assert_same_rows(score_texts(docs, corpus_model), scores)


def test_model_trained_on_small_subset_scores_full_corpus(spark):
    docs = documents(spark, SCORING_ROWS)
    training_filter = F.col("doc_id") < 3
    expected = score_texts(docs, train_model(docs.where(training_filter)))
    assert_same_rows(
        score_texts(docs, train_model(docs, learn_from=training_filter)), expected
    )


def test_training_and_routed_scoring_clean_up_shuffle_files(spark):
    def list_shuffle_files():
        local_dirs = (
            spark._jvm.org.apache.spark.SparkEnv.get()
            .blockManager()
            .diskBlockManager()
            .localDirsString()
        )
        return {
            path
            for local_dir in local_dirs
            for path in Path(local_dir).glob("*/shuffle_*.data")
        }

    existing_files = list_shuffle_files()
    docs = documents(spark, TRAINING_ROWS[:60])
    score_texts(docs, train_model(docs), max_filter_bytes=0)
    deadline = time.monotonic() + 3
    # Only the counts and totals that the model collects may leave shuffle files behind, and those are tiny.
    while large_files := [
        path
        for path in list_shuffle_files() - existing_files
        if path.exists() and path.stat().st_size > 2000
    ]:
        assert time.monotonic() < deadline, large_files
        time.sleep(0.1)


@pytest.mark.parametrize("limit", [-1, 2**20], ids=["routed", "broadcast"])
def test_empty_tables(spark, model, limit):
    assert score_texts(documents(spark, []), model, limit).isEmpty()
    (row,) = collect_rows(
        score_texts(
            documents(spark, [(1, "a b")]), train_model(documents(spark, [])), limit
        )
    )
    assert row == {
        "doc_id": 1,
        "n_tokens": 3,
        "n_known": 0,
        "base_score": 0,
        "score": 0,
        "perplexity": 1,
    }


def test_model_outperforms_baseline_on_held_out_documents(spark, corpus_dir):
    texts = to_sorted_tuples(
        queries.read_corpus_table(spark, corpus_dir), "doc_id", "text"
    )
    training_rows = [row for row in texts if zlib.crc32(str(row[0]).encode()) % 7 != 2]
    result = queries.language_model_scores(spark, corpus_dir)
    assert_same_rows(
        result.select("doc_id", "n_tokens", "n_known", "base_score"),
        _compute_baseline_scores(training_rows, texts),
    )
    held_out = result.where("held_out").toPandas()
    assert len(held_out) == len(texts) - len(training_rows)
    assert set(held_out.train_tokens) == {
        sum(len(_tokenize(text)) for _, text in training_rows)
    }
    assert held_out.score.sum() > held_out.base_score.sum()
