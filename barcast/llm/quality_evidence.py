"""Text-only quality scoring, with one sparse logistic regression model per defect type."""

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc

from barcast.llm.ragged import (
    Words,
    lengths_to_bounds,
    hash_strings,
    mix64,
    concat_ranges,
    row_indices,
    row_sums,
    run_starts,
    split_words,
)

# A term is a word or a prefix of one of these lengths. Prefixes act as stems shared by a word's inflected forms.
STEM_LENGTHS = (3, 4, 5, 6, 7, 8)
TERMS = 2**21
# Each term has two binary features: it occurs in the text, and it occurs more than once.
WORD_FEATURES = 2 * TERMS
# Word shapes measured as a fraction of a text's words: no letters, contains digits, contains unusual symbols,
# all caps, capitalised, ends a sentence, very short and very long.
WORD_SHAPES = (
    r"^\PL+$",
    r"\pN",
    r"[^\pL\pM\pN.,;:'\"()?-]",
    r"^\P{Ll}*\p{Lu}{2}\P{Ll}*$",
    r"^\p{Lu}",
    r"[.?!]$",
    r"^.{1,3}$",
    r"^.{25}",
)
# Each fraction sets one binary feature per threshold that it reaches.
SHARE_STEPS = np.array([0.05, 0.1, 0.2, 0.3, 0.4, 0.5, 0.6, 0.7, 0.8, 0.9])
FEATURES = WORD_FEATURES + (len(WORD_SHAPES) + 2) * len(SHARE_STEPS)
# Forward selection adds the terms with the highest score-test statistic at each step, until none exceeds MIN_GAIN.
TERMS_PER_STEP = 32
MIN_GAIN = 4
RIDGE = 0.1


def _distinct(values: np.ndarray) -> np.ndarray:
    values = np.sort(values)
    return values[run_starts(values)]


def _shape_cells(words: Words, normalised: pa.Array) -> np.ndarray:
    """Return ``row * FEATURES + feature`` indices for word-shape, doubled-word and duplicate-bigram fractions."""
    rows = row_indices(words.bounds)
    lengths = np.diff(words.bounds)
    masks = [
        pc.match_substring_regex(words.distinct, shape).to_numpy(zero_copy_only=False)
        for shape in WORD_SHAPES
    ]
    counts = [row_sums(mask[words.codes], words.bounds) for mask in masks]

    hashes = hash_strings(normalised)[words.codes]
    prev = np.where(run_starts(rows), 0, np.roll(hashes, 1))
    bigrams = _distinct(rows << 32 | (mix64(prev) + hashes) % 2**32)
    counts += [
        row_sums(hashes == prev, words.bounds),
        lengths - np.bincount(bigrams >> 32, minlength=len(lengths)),
    ]

    fractions = np.stack(counts, axis=1) / np.maximum(lengths, 1)[:, None]
    row_ids, feature_offsets = np.nonzero(
        (fractions[:, :, None] >= SHARE_STEPS).reshape(len(lengths), -1)
    )
    return row_ids * FEATURES + WORD_FEATURES + feature_offsets


def _term_cells(
    words: Words, normalised: pa.Array, vocabulary: np.ndarray | None
) -> np.ndarray:
    """Return ``row * FEATURES + feature`` indices for each text's term-presence and repeated-term features."""
    stems = [
        pc.utf8_slice_codeunits(normalised, 0, length).dictionary_encode()
        for length in STEM_LENGTHS
    ]
    hashes = [hash_strings(stem.dictionary)[stem.indices.to_numpy()] for stem in stems]
    terms = np.stack([*hashes, hash_strings(normalised)], axis=1) % TERMS
    mask = np.diff(terms, axis=1, prepend=-1) != 0
    if vocabulary is not None:
        mask &= np.isin(terms, vocabulary, kind="table")
    bounds = lengths_to_bounds(mask.sum(axis=1))
    sizes = np.diff(bounds)[words.codes]
    indices = (
        np.repeat(row_indices(words.bounds) * FEATURES, sizes)
        + terms[mask][concat_ranges(bounds[words.codes], sizes)]
    )
    indices, counts = np.unique(indices, return_counts=True)
    return np.concatenate([indices, indices[counts > 1] + TERMS])


def text_features(
    batch: pa.Array, vocabulary: np.ndarray | None = None
) -> tuple[np.ndarray, np.ndarray]:
    """Extract each text's feature ids as a ragged array. Terms are restricted to ``vocabulary`` if it is given."""
    words = split_words(batch)
    normalised = pc.utf8_lower(
        pc.replace_substring_regex(words.distinct, r"^\PL+|\PL+$", "")
    )
    indices = np.sort(
        np.concatenate(
            [
                _term_cells(words, normalised, vocabulary),
                _shape_cells(words, normalised),
            ]
        )
    )
    return (indices % FEATURES).astype(np.int32), np.searchsorted(
        indices, np.arange(len(batch) + 1) * FEATURES
    )


def terms_of(features: np.ndarray) -> np.ndarray:
    """Return the distinct term ids referenced by the given features."""
    return _distinct(features[features < WORD_FEATURES] % TERMS)


def _sigmoid(logits: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -logits))


def _ridge_logistic(design: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Fit L2-regularised logistic regression weights using Newton's method with step halving."""

    def loss(weights: np.ndarray) -> float:
        return (
            np.logaddexp(0, (1 - 2 * target) * (design @ weights)).sum()
            + RIDGE / 2 * weights @ weights
        )

    weights = np.zeros(design.shape[1])
    while True:
        probs = _sigmoid(design @ weights)
        prev_loss = loss(weights)
        hessian = (design.T * (probs * (1 - probs))) @ design + RIDGE * np.eye(
            len(weights)
        )
        step = np.linalg.solve(hessian, design.T @ (target - probs) - RIDGE * weights)
        while (new_loss := loss(weights + step)) > prev_loss:
            step /= 2
        weights += step
        if prev_loss - new_loss < 1e-3:
            return weights


class DefectModel(NamedTuple):
    """A sparse logistic regression model for one defect type."""

    name: str
    bias: float
    features: np.ndarray
    weights: np.ndarray

    @classmethod
    def fit(
        cls, name: str, features: np.ndarray, bounds: np.ndarray, target: np.ndarray
    ) -> "DefectModel":
        """Fit by forward selection: start with the shape features and add the terms that best explain missed defects.

        Selecting on residuals prevents the vocabulary of one heavily duplicated text from dominating the model.
        """
        rows, (codes, feature_ids) = row_indices(bounds), pd.factorize(
            features, sort=True
        )
        selected = np.empty(0, np.int64)
        to_add = np.flatnonzero(feature_ids >= WORD_FEATURES)
        while True:
            selected = np.concatenate([selected, to_add])
            columns = np.zeros(len(feature_ids), np.int32)
            columns[selected] = np.arange(1, len(selected) + 1)
            design = np.zeros((len(target), len(selected) + 1))
            design[:, 0] = design[rows, columns[codes]] = 1
            weights = _ridge_logistic(design, target)
            probs = _sigmoid(design @ weights)
            gradient = np.bincount(codes, (target - probs)[rows])
            hessian_diag = np.bincount(codes, (probs * (1 - probs))[rows])
            gain = np.where(
                (columns > 0) | (gradient < 0), 0, gradient**2 / (hessian_diag + 1)
            )
            candidates = np.flatnonzero(gain > MIN_GAIN)
            to_add = candidates[
                np.argsort(-gain[candidates], kind="stable")[:TERMS_PER_STEP]
            ]
            if not len(to_add):
                return cls(name, weights[0], feature_ids[selected], weights[1:])

    def chance(self, features: np.ndarray, bounds: np.ndarray) -> np.ndarray:
        """Predict the probability that each text has the defect."""
        weights = np.zeros(FEATURES)
        weights[self.features] = self.weights
        return _sigmoid(self.bias + row_sums(weights[features], bounds))


def text_evidence(
    batch: pa.Array, models: Sequence[DefectModel]
) -> tuple[np.ndarray, pa.Array]:
    """Return each text's probability of having no defect, and its most likely defect."""
    if not models:
        return np.ones(len(batch)), pa.nulls(len(batch), pa.string())
    features, bounds = text_features(
        batch, terms_of(np.concatenate([model.features for model in models]))
    )
    probs = np.stack([model.chance(features, bounds) for model in models])
    return (1 - probs).prod(axis=0), pa.array([model.name for model in models]).take(
        probs.argmax(axis=0)
    )
