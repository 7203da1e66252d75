import random
from functools import cache
from itertools import combinations

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from barcast import scratch
from barcast.llm import edit_distance
from barcast.llm.edit_distance import bounded_edit_distance, bounded_edit_distances


@cache
def _edit_distance(left, right):
    row = list(range(len(right) + 1))
    for i, a in enumerate(left, 1):
        prev_row, row = row, [i]
        for j, b in enumerate(right, 1):
            row.append(min(prev_row[j] + 1, row[-1] + 1, prev_row[j - 1] + (a != b)))
    return row[-1]


def _max_allowed_edits(length):
    return max(2, length // 20, min(length * 8 // 100, 16) * (length >= 100))


def _mutate_line(line, rng):
    for _ in range(rng.randint(0, 3)):
        pos = rng.randint(0, len(line))
        line = (
            line[:pos]
            + rng.choice(["", "x", "é", "😀"])
            + line[pos + rng.randint(0, 1) :]
        )
    return line


@settings(max_examples=600)
@given(st.text("abé", max_size=12), st.text("abé", max_size=12), st.integers(0, 5))
def test_banded_distance_matches_full_levenshtein(left, right, limit):
    assert bounded_edit_distance(left, right, limit) == min(
        _edit_distance(left, right), limit + 1
    )


def test_batched_distances_match_scalar_distances():
    rng = random.Random(0)
    lefts = rights = [
        "".join(rng.choices("ab\0é", k=rng.randrange(200))) for _ in range(500)
    ]
    for start in range(0, 500, 10):
        rights = rights[:start] + [_mutate_line(line, rng) for line in rights[start:]]
    limits = [rng.randrange(50) for _ in lefts]
    for pairs in ((lefts, rights), (rights, lefts)):
        expected = list(map(bounded_edit_distance, *pairs, limits))
        assert bounded_edit_distances(*pairs, np.array(limits)).tolist() == expected


@pytest.mark.parametrize("followed", [3, 512])
def test_distances_of_unrelated_texts_match_full_levenshtein(monkeypatch, followed):
    monkeypatch.setattr(edit_distance, "FOLLOWED_EDITS", followed)
    rng = random.Random(1)
    lefts, rights = (
        ["".join(rng.choices("a 😀", k=rng.randrange(14))) for _ in range(2000)]
        for _ in range(2)
    )
    limits = [rng.randrange(16) for _ in lefts]
    expected = [
        min(_edit_distance(a, b), limit + 1)
        for a, b, limit in zip(lefts, rights, limits)
    ]
    assert bounded_edit_distances(lefts, rights, np.array(limits)).tolist() == expected


def _brute_force_edges(rows, rule):
    for (earlier_id, a), (later_id, b) in combinations(rows, 2):
        shorter_length = min(len(a), len(b))
        if shorter_length >= rule.min_length:
            limit = rule.edits(shorter_length)
            if (distance := bounded_edit_distance(a, b, limit)) <= limit:
                yield later_id, earlier_id, distance


@pytest.mark.parametrize("letters", [3, 300, 70_000])
def test_distances_by_index_match_scalar_distances(letters):
    rng = random.Random(0)
    alphabet = [chr(0x10000 + n) for n in range(letters)]
    # Synthetic lines of random characters, mutated variants, and one text containing the whole alphabet.
    bases = ["".join(rng.choices(alphabet, k=length)) for length in (0, 9, 300)]
    texts = [
        _mutate_line(_mutate_line(base, rng), rng) for base in bases for _ in range(10)
    ] + ["".join(alphabet)]
    pairs = [
        (a, b, rng.randrange(12)) for a in range(len(texts)) for b in range(len(texts))
    ]
    expected = [
        bounded_edit_distance(texts[a], texts[b], limit) for a, b, limit in pairs
    ]
    assert (
        edit_distance.edit_distances_by_index(texts, *np.array(pairs).T).tolist()
        == expected
    )
