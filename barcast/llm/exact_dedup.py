"""Incremental exact deduplication of a corpus.

Each batch is written as an immutable snapshot: its normalised texts, its distinct digests in hash buckets, and a
binary fuse filter per bucket. The digests of a new batch are checked against the filters of all earlier snapshots, and
only the positives are joined to those snapshots' buckets. Duplicates within the batch are found by grouping on digest.
Both kinds of candidate are then compared byte for byte; no other rows are grouped by text.
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass
from functools import cached_property, reduce

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from barcast.llm.documents import (
    drop_documents,
    document_key,
    filter_documents,
    text_hash,
    texts,
)
from barcast.llm.fuse_filter import FuseFilter
from barcast.llm.joins import broadcast_if_small, salted_join, bloom_filtered_join
from barcast.scratch import materialize, get_checkpoint_dir, workspace
from barcast.sources.files import temporary_folder

DIGESTS_PER_BUCKET = 2**18
MIN_BUCKETS = 16
# Whitespace that is not already a single space. In Java, \s matches the space and U+0009 to U+000D.
IRREGULAR_SPACE = r"\s{2,}|[\x09-\x0D]"
TEXTS = "doc_id long, text_hash long, digest binary, body string"
BUCKETS = "bucket long, digest binary, size long"
FILTERS = "bucket long, seed int, segment_length int, cells binary"


def _bucket(num_buckets: int) -> Column:
    return F.pmod(F.xxhash64("digest"), F.lit(num_buckets)).alias("bucket")


def _build_filter(bucket: tuple[pa.Scalar], digests: pa.Table) -> pa.Table:
    fuse_filter = FuseFilter.build(digests["key"].to_numpy())
    seed = pa.array([fuse_filter.seed], pa.int32())
    segment_length = pa.array([fuse_filter.segment_length], pa.int32())
    return pa.table(
        {
            "bucket": [bucket[0]],
            "seed": seed,
            "segment_length": segment_length,
            "cells": [fuse_filter.cells],
        }
    )


def _apply_filter(digests: pa.Table, filters: pa.Table) -> pa.Table:
    if not len(filters):
        return digests.select(["digest"])[:0]
    fuse_filter = FuseFilter(
        *(filters[field][0].as_py() for field in FuseFilter._fields)
    )
    return digests.select(["digest"]).filter(
        fuse_filter.may_hold(digests["key"].to_numpy())
    )


@dataclass(frozen=True)
class Snapshot:
    """An immutable snapshot of one batch, stored in the directory ``path``."""

    spark: SparkSession
    path: str

    @classmethod
    def seal(cls, docs: DataFrame, path: str) -> "Snapshot":
        """Write a snapshot of ``docs`` to a new directory, manifest last so that a partial write cannot be used."""
        snapshot = cls(docs.sparkSession, path)
        normalised = texts(docs, text_hash()).withColumn(
            "body", F.regexp_replace("text", IRREGULAR_SPACE, " ")
        )
        digest = F.unhex(F.sha2("body", 256)).alias("digest")
        normalised.select("doc_id", "text_hash", digest, "body").write.parquet(
            f"{path}/texts"
        )

        num_buckets = 2 ** math.ceil(
            math.log2(max(MIN_BUCKETS, snapshot.texts.count() / DIGESTS_PER_BUCKET))
        )
        digests = snapshot.texts.groupBy("digest").agg(F.count("*").alias("size"))
        digests.select(_bucket(num_buckets), "digest", "size").write.parquet(
            f"{path}/buckets"
        )

        keys = snapshot.buckets.select("bucket", F.xxhash64("digest").alias("key"))
        keys.groupBy("bucket").applyInArrow(_build_filter, FILTERS).write.parquet(
            f"{path}/filters"
        )
        snapshot.spark.range(num_buckets, num_buckets + 1, numPartitions=1).toDF(
            "buckets"
        ).write.json(f"{path}/manifest")
        return snapshot

    @cached_property
    def bucket_count(self) -> int:
        """The number of buckets: a power of two that keeps each to at most about ``DIGESTS_PER_BUCKET`` digests."""
        return (
            self.spark.read.json(f"{self.path}/manifest", "buckets long")
            .first()
            .buckets
        )

    @cached_property
    def texts(self) -> DataFrame:
        """All rows, with the normalised text as ``body`` and its SHA-256 as ``digest``."""
        return self.spark.read.schema(TEXTS).parquet(f"{self.path}/texts")

    @cached_property
    def buckets(self) -> DataFrame:
        """The distinct digests, each with its bucket and row count."""
        return self.spark.read.schema(BUCKETS).parquet(f"{self.path}/buckets")

    @cached_property
    def filters(self) -> DataFrame:
        """The binary fuse filter for each bucket."""
        return self.spark.read.schema(FILTERS).parquet(f"{self.path}/filters")

    def screen(self, batch: "Snapshot") -> DataFrame:
        """Return the digests of ``batch`` that pass this snapshot's filters, including false positives.

        Filters grow with the corpus, so they are cogrouped with the digests rather than broadcast. If the batch is
        larger than this snapshot, each filter is replicated across several groups to keep the groups small.
        """
        num_groups = max(self.bucket_count, batch.bucket_count)
        digests = batch.buckets.select(
            _bucket(num_groups), "digest", F.xxhash64("digest").alias("key")
        )
        replica_bucket = F.explode(
            F.sequence("bucket", F.lit(num_groups - 1), F.lit(self.bucket_count))
        )
        filters = self.filters.withColumn("bucket", replica_bucket)
        return (
            digests.groupBy("bucket")
            .cogroup(filters.groupBy("bucket"))
            .applyInArrow(_apply_filter, "digest binary")
        )

    def shared_digests(self, batch: "Snapshot") -> DataFrame:
        """Return the digests of ``batch`` present in this snapshot, verifying filter positives against its buckets."""
        positives = self.screen(batch).select(_bucket(self.bucket_count), "digest")
        return positives.join(self.buckets, ["bucket", "digest"], "left_semi").select(
            "digest"
        )


def find_incremental_duplicates(
    batches: Sequence[Snapshot], history: Sequence[Snapshot] = ()
) -> DataFrame:
    """Return the ``find_exact_duplicates`` result for new ``batches``, compared with each other and ``history``.

    Historical rows take precedence over new rows regardless of id. ``group_size`` counts both.
    """
    snapshots = [*history, *batches]
    digest_dfs = [
        batch.buckets.filter("size > 1").select("digest") for batch in batches
    ]
    for position, batch in enumerate(batches, len(history)):
        digest_dfs += [
            earlier.shared_digests(batch) for earlier in snapshots[:position]
        ]
    text_dfs = [
        snapshot.texts.withColumn("new", F.lit(i >= len(history)))
        for i, snapshot in enumerate(snapshots)
    ]
    corpus = reduce(DataFrame.union, text_dfs)

    with workspace(corpus.sparkSession, "exact-dedup") as checkpoint:
        dup_digests = checkpoint(reduce(DataFrame.union, digest_dfs))
        candidates = bloom_filtered_join(corpus, dup_digests, "digest", "left_semi")
        groups = candidates.groupBy("digest", "body").agg(
            F.coalesce(
                F.min(F.when(~F.col("new"), F.col("doc_id"))), F.min("doc_id")
            ).alias("keep_id"),
            F.count("*").alias("size"),
            F.bool_and("new").alias("first_seen"),
        )
        groups = checkpoint(groups.withColumnRenamed("body", "group_body"))
        duplicates = salted_join(
            candidates.filter("new"), groups, "digest", ["doc_id"]
        ).filter("body = group_body")
        defaults = {
            "keep_id": F.col("doc_id"),
            "size": F.lit(1),
            "first_seen": F.lit(True),
        }
        unique = (
            corpus.filter("new")
            .join(broadcast_if_small(dup_digests), "digest", "left_anti")
            .withColumns(defaults)
        )
        output_exprs = (
            "doc_id",
            "keep_id",
            "bigint(size) as group_size",
            "first_seen and doc_id <=> keep_id as kept",
            "lower(hex(digest)) as text_sha256",
            "text_hash",
        )
        return materialize(
            duplicates.selectExpr(*output_exprs).union(unique.selectExpr(*output_exprs))
        )


def find_exact_duplicates(docs: DataFrame, batches: int = 2) -> DataFrame:
    """Return ``doc_id``, ``keep_id``, ``group_size``, ``kept``, ``text_sha256`` and ``text_hash`` for every row.

    The corpus is processed as ``batches`` consecutive id ranges; the batch count does not affect the result.
    Texts are duplicates if they are identical after collapsing each run of ASCII whitespace to one space, and the
    lowest id in each group is kept. Null texts equal empty ones, and long texts are not truncated. Repeated rows all
    count towards ``group_size`` and get the same result. A row with a null id is kept only if no row with a non-null
    id has the same text. Other columns are ignored, and empty input returns no rows.
    """
    spark, df = docs.sparkSession, texts(docs)
    quantiles = F.percentile_approx(
        "doc_id", [(i + 1) / batches for i in range(batches)], 100
    )
    bounds = (df.agg(quantiles).first()[0] or [])[:-1]
    doc_id, unbounded = F.col("doc_id"), F.lit(True)
    lower_conds = [unbounded, *(doc_id.isNull() | (doc_id > b) for b in bounds)]
    upper_conds = [doc_id <= b for b in bounds]
    with temporary_folder(
        spark, get_checkpoint_dir(spark), "barcast-snapshots"
    ) as temp_dir:
        parts = [
            df.filter(lower & upper)
            for lower, upper in zip(lower_conds, [*upper_conds, unbounded], strict=True)
        ]
        return find_incremental_duplicates(
            [Snapshot.seal(part, f"{temp_dir}/{i}") for i, part in enumerate(parts)]
        )


def drop_exact_duplicates(docs: DataFrame) -> DataFrame:
    """Return the rows that ``find_exact_duplicates`` marks as kept, preserving all columns.

    If several rows tie on id and text, such as repeated rows, only the one whose JSON form sorts first is kept.
    """
    results = find_exact_duplicates(docs)
    canonical = results.filter("kept and group_size > 1")
    ties = canonical.groupBy("text_sha256", "doc_id").agg(
        F.min("text_hash").alias("text_hash"), F.count("*").alias("n")
    )
    ties = materialize(ties.filter("n > 1"))
    if ties.isEmpty():
        return drop_documents(docs, results.filter("not kept"))
    tied_rows = canonical.join(ties, "text_sha256", "left_semi")
    row = F.struct(*(docs[position] for position in range(len(docs.columns))))
    resolved = (
        filter_documents(docs, ties)
        .groupBy(document_key(text_hash()))
        .agg(F.min_by(row, F.to_json(row)).alias("row"))
    )
    return drop_documents(
        docs, materialize(results.filter("not kept").unionByName(tied_rows))
    ).union(resolved.select("row.*"))
