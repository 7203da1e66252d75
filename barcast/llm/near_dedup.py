"""Near-duplicate detection using LSH on min-max hash signatures, with every edge verified on the full shingle sets.

1. Documents with identical shingle sets collapse into one node, so exact duplicates add no further work.
2. Nodes that match in a band share a bucket. Each node is compared with one leader, the smallest node in any of its
   buckets, which connects a cluster of near duplicates with one comparison per member.
3. Buckets that now fall within a single connected component are resolved. The members of all other buckets are
   resolved exactly, by prefix filtering against a few pivots at a time, until no candidate pairs remain.

Buckets are never capped or expanded into all pairs. Only the texts of bucket members are read a second time.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from barcast.llm.components import flatten, merge_components, relabel_nodes
from barcast.llm.documents import (
    drop_documents,
    document_key,
    map_texts,
    text_hash,
    texts,
    sanitized_text,
)
from barcast.llm.joins import broadcast_if_small, salted_join, bloom_filtered_join
from barcast.llm.min_max_hash import (
    compute_band_keys,
    compute_set_digests,
    build_shingle_sets,
)
from barcast.llm.ragged import to_lists
from barcast.scratch import Materializer, materialize, workspace

FIRST_PIVOTS, PIVOT_GROWTH = 8, 32
# Up to this rank, Spark applies the window group limit within each task before the shuffle.
MAX_PIVOTS = 1000


@dataclass(frozen=True)
class SimilarityRule:
    """Documents match if their sets of ``shingle_words``-word shingles have Jaccard similarity of ``percent`` or more.

    Two sets with similarity s share no LSH bucket with probability ``(1 - s**rows) ** bands``. With the defaults, this
    false negative rate is 6e-5 at the threshold and 3e-11 at 0.9.
    """

    shingle_words: int = 5
    percent: int = 80
    bands: int = 32
    rows: int = 6


def _compute_lsh_buckets(docs: DataFrame, rule: SimilarityRule) -> DataFrame:
    def hash_batch(batch: pa.Array) -> list:
        shingles, bounds = build_shingle_sets(batch, rule.shingle_words)
        buckets = compute_band_keys(shingles, bounds, rule.bands, rule.rows).ravel()
        return [
            np.diff(bounds),
            compute_set_digests(shingles, bounds),
            to_lists(buckets, np.arange(len(bounds)) * rule.bands),
        ]

    return map_texts(
        texts(docs, text_hash()),
        hash_batch,
        "n_shingles long, digest binary, buckets array<long>",
    )


def _load_shingle_sets(
    docs: DataFrame, candidates: DataFrame, rule: SimilarityRule
) -> DataFrame:
    """Return ``node`` and ``shingles`` for ``candidates``, a materialized table of each ``node`` and its ``doc``."""
    df = bloom_filtered_join(
        docs.select(document_key(text_hash()).alias("doc"), sanitized_text()),
        candidates,
        "doc",
    )
    df = df.select("node", "text").distinct()
    return map_texts(
        df,
        lambda batch: [to_lists(*build_shingle_sets(batch, rule.shingle_words))],
        "shingles array<long>",
    )


def _verify_candidate_pairs(
    pairs: DataFrame, shingle_sets: DataFrame, rule: SimilarityRule
) -> DataFrame:
    """Filter the materialized pairs (``a``, ``b``) to those whose exact Jaccard similarity meets the threshold."""
    pairs = broadcast_if_small(pairs)
    left = shingle_sets.toDF("a", "left").join(pairs, "a")
    right = shingle_sets.toDF("b", "right").join(pairs, "b", "left_semi")
    overlap = F.size(F.array_intersect("left", "right")).cast("long")
    total_size = F.size("left").cast("long") + F.size("right")
    return (
        left.join(right, "b")
        .filter((100 + rule.percent) * overlap >= rule.percent * total_size)
        .select("a", "b")
    )


def _build_prefix_index(
    labelled_sets: DataFrame, rule: SimilarityRule, checkpoint: Materializer
) -> DataFrame:
    """Index each shingle that could be the rarest one a set shares with a matching set in another component.

    In that case, the overlap is limited to that shingle and those after it in frequency order. This gives ``reach``,
    an upper bound on the size of the other set.
    """
    shingles = labelled_sets.select(
        "node",
        "label",
        F.size("shingles").alias("n"),
        F.explode("shingles").alias("shingle"),
    )
    counts = shingles.groupBy("shingle").agg(
        F.count("*").alias("size"), F.expr("min(label) < max(label) as mixed")
    )
    shared_df = salted_join(
        shingles, checkpoint(counts.filter("mixed").drop("mixed")), "shingle", ["node"]
    )
    max_overlap = (
        F.row_number()
        .over(Window.partitionBy("node").orderBy(F.desc("size"), "shingle"))
        .cast("long")
    )
    max_match_size = F.floor(max_overlap * (100 + rule.percent) / rule.percent) - F.col(
        "n"
    )
    return (
        shared_df.withColumn("reach", max_match_size)
        .filter(f"100 * reach >= {rule.percent} * bigint(n)")
        .drop("size")
    )


def _prune_prefix_index(prefixes: DataFrame, checkpoint: Materializer) -> DataFrame:
    """Keep the prefix entries whose shingle still spans multiple components and occurs in a set of compatible size."""
    aggs = (
        "count(*) as size",
        "min(label) < max(label) as mixed",
        "min(n) as least",
        "max(reach) as furthest",
    )
    shingle_stats = checkpoint(
        prefixes.groupBy("shingle")
        .agg(*map(F.expr, aggs))
        .filter("mixed and least <= furthest")
    )
    pruned_df = salted_join(prefixes, shingle_stats, "shingle", ["node"]).filter(
        "least <= reach and n <= furthest"
    )
    return checkpoint(pruned_df.select(prefixes.columns))


def _resolve_remaining_links(
    unresolved: DataFrame,
    shingle_sets: DataFrame,
    roots: DataFrame,
    rule: SimilarityRule,
    checkpoint: Materializer,
) -> DataFrame:
    """Find every cross-component edge among the ``unresolved`` nodes and merge it into ``roots``.

    Each iteration takes the entries with the largest ``reach`` per shingle as pivots, compares them with entries from
    other components and removes them from the index. Shingles that no longer span multiple components are pruned too,
    so large clusters converge in few iterations.
    """
    prefixes = checkpoint(
        _build_prefix_index(
            shingle_sets.join(broadcast_if_small(unresolved), "node"), rule, checkpoint
        )
    )
    pivot_limit = FIRST_PIVOTS
    rank = F.row_number().over(
        Window.partitionBy("shingle").orderBy(F.col("n") - F.col("reach"), "node")
    )
    while not (prefixes := _prune_prefix_index(prefixes, checkpoint)).isEmpty():
        pivots = checkpoint(
            prefixes.withColumn("rank", rank).filter(F.col("rank") <= pivot_limit)
        )
        pairs = prefixes.alias("a").join(pivots.alias("b"), "shingle")
        pairs = pairs.filter("a.label != b.label and a.n <= b.reach and b.n <= a.reach")
        pairs = pairs.filter("(a.n - a.reach, a.node) > (b.n - b.reach, b.node)")
        pairs = checkpoint(pairs.selectExpr("a.node as a", "b.node as b").distinct())
        roots = merge_components(
            roots, _verify_candidate_pairs(pairs, shingle_sets, rule), checkpoint
        )
        if pivots.count() == prefixes.count():
            break
        remaining = prefixes.join(pivots, ["shingle", "node"], "left_anti")
        prefixes = checkpoint(
            relabel_nodes(remaining, "label", broadcast_if_small(roots))
        )
        pivot_limit = min(pivot_limit * PIVOT_GROWTH, MAX_PIVOTS)
    return roots


def _find_connected_components(
    docs: DataFrame, nodes: DataFrame, rule: SimilarityRule, checkpoint: Materializer
) -> DataFrame:
    """Return the ``root`` of each ``node`` that is connected, directly or transitively, to a node with a smaller id."""
    members = nodes.select("node", F.explode("buckets").alias("bucket"))
    buckets = members.groupBy("bucket").agg(
        F.count("*").alias("size"), F.min("node").alias("leader")
    )
    members = checkpoint(
        salted_join(members, checkpoint(buckets.filter("size > 1")), "bucket", ["node"])
    )
    leaders = members.groupBy("node").agg(F.min("leader").alias("leader"))
    candidates = checkpoint(nodes.select("node", "doc").join(leaders, "node"))
    shingle_sets = checkpoint(_load_shingle_sets(docs, candidates, rule))
    pairs = candidates.filter("leader < node").selectExpr("node as a", "leader as b")
    roots = flatten(
        checkpoint(
            _verify_candidate_pairs(pairs, shingle_sets, rule).toDF("node", "root")
        ),
        checkpoint,
    )

    labelled = relabel_nodes(
        members.selectExpr("bucket", "node", "node as label"),
        "label",
        broadcast_if_small(roots),
    )
    stats = labelled.groupBy("bucket").agg(
        F.count("*").alias("size"), F.expr("min(label) < max(label) as mixed")
    )
    unresolved = salted_join(
        labelled, checkpoint(stats.filter("mixed")), "bucket", ["node"]
    ).select("node", "label")
    unresolved = checkpoint(unresolved.distinct())
    return (
        roots
        if unresolved.isEmpty()
        else _resolve_remaining_links(unresolved, shingle_sets, roots, rule, checkpoint)
    )


def find_near_duplicates(
    docs: DataFrame, rule: SimilarityRule = SimilarityRule()
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``component_id``, ``kept`` and ``text_hash`` for every row.

    Texts are ASCII-lowercased and split on ASCII whitespace. ``component_id`` is the smallest id in the connected
    component, and that document is kept. A text shorter than a shingle is one shingle, and long texts are not
    truncated. A text that is null or has no words has no shingles, matches nothing and is kept. Duplicate rows get the
    same result. A row with a null id is matched like any other, but is kept only if all ids in its component are null.
    Other columns are ignored, and empty input returns no rows.
    """
    with workspace(docs.sparkSession, "near-dedup") as checkpoint:
        hashed_docs = checkpoint(_compute_lsh_buckets(docs, rule))
        distinct_sets = (
            hashed_docs.filter("n_shingles > 0")
            .groupBy("digest")
            .agg(
                F.count("*").alias("size"),
                F.min(document_key()).alias("doc"),
                F.any_value("buckets").alias("buckets"),
            )
        )
        nodes = checkpoint(
            distinct_sets.withColumn("node", F.monotonically_increasing_id())
        )
        roots = _find_connected_components(docs, nodes, rule, checkpoint)

        labelled = nodes.select(
            "digest", "size", "doc.doc_id", F.col("node").alias("root")
        )
        labelled = relabel_nodes(labelled, "root", broadcast_if_small(roots))
        components = checkpoint(
            labelled.groupBy("root").agg(
                F.min("doc_id").alias("component_id"), F.count("*").alias("size")
            )
        )
        component_ids = salted_join(
            labelled.select("digest", "root"), components, "root", ["digest"]
        ).drop("root", "size")
        joined = salted_join(
            hashed_docs, component_ids, "digest", ["doc_id"], "left", sizes=nodes
        )
        component = F.coalesce("component_id", "doc_id")
        is_kept = component.eqNullSafe(F.col("doc_id")).alias("kept")
        return materialize(
            joined.select(
                "doc_id",
                "n_shingles",
                component.alias("component_id"),
                is_kept,
                "text_hash",
            )
        )


def drop_near_duplicates(
    docs: DataFrame, rule: SimilarityRule = SimilarityRule()
) -> DataFrame:
    """Deduplicate ``docs`` to one document per ``find_near_duplicates`` component, preserving all columns."""
    return drop_documents(docs, find_near_duplicates(docs, rule).filter("not kept"))
