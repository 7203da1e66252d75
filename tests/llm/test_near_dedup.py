import random
from itertools import combinations

import numpy as np
import pytest

from barcast.llm import near_dedup
from barcast.llm.components import merge_components
from barcast.llm.min_max_hash import compute_signatures
from barcast.llm.near_dedup import (
    SimilarityRule,
    drop_near_duplicates,
    find_near_duplicates,
)
from barcast.scratch import materialize
from tests.llm.corpus import (
    LONG,
    EDGE_CASE_ROWS,
    documents,
    to_sorted_tuples,
    generate_text,
    split_words,
)


def _mutate_text(text, num_edits, rng):
    words = text.split()
    for pos in rng.sample(range(len(words)), num_edits):
        words[pos] = f"edit{rng.randrange(10**6)}"
    return " ".join(words)


def _generate_edge_cases():
    """Generate clusters near the similarity threshold, a chain with dissimilar ends, and boilerplate-heavy texts."""
    rng = random.Random(1)
    chain = generate_text(1, 300).split()
    texts = [
        _mutate_text(generate_text(seed, 100), rng.randint(0, 7), rng)
        for seed in (2, 3)
        for _ in range(25)
    ]
    texts += [" ".join(chain[start : start + 100]) for start in range(0, 200, 9)]
    texts += [
        f"{generate_text(4, 80)} {generate_text(100 + n, rng.randint(5, 25))}"
        for n in range(30)
    ]
    texts += [
        "a b c d e",
        "A B C D E F",
        "a b c d e f g h",
        "É b",
        "é b",
        "alone",
        "ALONE",
        LONG + " more",
    ]
    rng.shuffle(texts)
    return [*enumerate(texts, 1000), *EDGE_CASE_ROWS, (None, "a b c d e")]


def _brute_force_clusters(rows, shingle_size):
    words = [split_words(text) for _, text in rows]
    shingle_sets = [
        {
            tuple(w[i : i + shingle_size])
            for i in range(max(len(w) - shingle_size + 1, bool(w)))
        }
        for w in words
    ]
    clusters = [{n} for n in range(len(rows))]
    for a, b in combinations(range(len(rows)), 2):
        overlap = len(shingle_sets[a] & shingle_sets[b])
        if overlap and 100 * overlap >= 80 * (
            len(shingle_sets[a]) + len(shingle_sets[b]) - overlap
        ):
            for n in (merged := clusters[a] | clusters[b]):
                clusters[n] = merged
    cluster_ids = [
        min((rows[n][0] for n in cluster if rows[n][0] is not None), default=None)
        for cluster in clusters
    ]
    return [
        (row[0], len(shingles), cluster_id, row[0] == cluster_id)
        for row, shingles, cluster_id in zip(rows, shingle_sets, cluster_ids)
    ]


def test_signatures_give_unbiased_jaccard_estimate():
    values = np.random.default_rng(0).integers(-(2**63), 2**63, (400, 100))
    sets = np.stack([values[:, :80], values[:, 20:]], axis=1)
    signatures = compute_signatures(sets.ravel(), np.arange(801) * 80, 96).reshape(
        400, 2, 192
    )
    estimates = (signatures[:, 0] == signatures[:, 1]).mean(axis=1)
    assert estimates.mean() == pytest.approx(0.6, abs=0.005)
    assert estimates.var() < 1.15 * 0.6 * 0.4 / 192


def test_connected_components_of_long_shuffled_path(spark):
    nodes = random.Random(0).sample(range(60), 60)
    edges = spark.createDataFrame(
        [*zip(nodes, nodes[1:]), (70, 71), (80, 80)], "a long, b long"
    )
    roots = merge_components(
        spark.createDataFrame([(72, 71)], "node long, root long"), edges, materialize
    )
    assert dict(roots.collect()) == {**dict.fromkeys(range(1, 60), 0), 71: 70, 72: 70}


def test_clusters_match_brute_force(spark, as_if_large, monkeypatch):
    monkeypatch.setattr(near_dedup, "FIRST_PIVOTS", 1)
    rows = _generate_edge_cases()
    actual = find_near_duplicates(
        documents(spark, rows), SimilarityRule(shingle_words=2)
    ).drop("text_hash")
    assert to_sorted_tuples(actual, *actual.columns) == to_sorted_tuples(
        _brute_force_clusters(rows, 2)
    )


def test_keeps_one_document_per_cluster(spark):
    rows = _generate_edge_cases()
    docs = documents(spark, rows)
    deduplicated_df = drop_near_duplicates(docs)
    assert deduplicated_df.columns == docs.columns
    expected = [
        row
        for row, (*_, is_canonical) in zip(rows, _brute_force_clusters(rows, 5))
        if is_canonical
    ]
    assert to_sorted_tuples(deduplicated_df, "doc_id", "text") == to_sorted_tuples(
        expected
    )
