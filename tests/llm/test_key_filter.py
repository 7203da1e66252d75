import numpy as np

from barcast.llm.key_filter import (
    MAX_LEVEL,
    KeyFilter,
    build_counting_filter,
    keys_to_slots,
    filter_size_in_words,
)
from barcast.llm.log_bloom import quantise
from barcast.llm.ragged import mix64


def test_key_filter_never_undercounts_and_has_few_false_positives():
    keys, absent_keys = np.split(mix64(np.arange(100_000)), 2)
    counts = np.where(np.arange(len(keys)) < 40, np.arange(len(keys)) + 1, 1)
    num_words = filter_size_in_words(counts.sum())
    key_filter = KeyFilter(
        build_counting_filter(
            keys_to_slots(np.repeat(keys, counts), num_words), num_words, MAX_LEVEL
        ),
        MAX_LEVEL,
    )
    assert (key_filter.levels(keys) >= quantise(counts)).all()
    assert (
        len(key_filter.likely(keys))
        == len(key_filter.above(keys, quantise(counts) - 1))
        == len(keys)
    )
    assert len(key_filter.above(absent_keys, 0)) < len(absent_keys) / 200
