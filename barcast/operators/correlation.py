"""Finding series that move almost as one, without comparing every series with every other.

Locality-sensitive hashing puts each series into one bucket per band. A band looks at a short stretch of days, so
two series meet on the days that they share, whatever they do on others. Only ids pass through the buckets, and a
crowded bucket is cut into tiles for different tasks. Each distinct candidate pair then fetches its two vectors once.
A series so full of holes that hashing would often miss its twin is instead held against all others, in blocks.
"""

import math
from datetime import date, timedelta

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barcast.defaults import BACKTEST_DAYS
from barcast.estimation import similarity
from barcast.functions.numeric import collect_sorted_values
from barcast.operators.rows import with_columns_evaluated_once, repartition_for_compute
from barcast.operators.series import calendar_returns
from barcast.scratch import materialize, workspace

MIN_SHARED_DAYS = 80

# Codes have this many bits more than it takes to number the series, so that few buckets are shared by chance.
SPARE_BITS = 5

# Bands are sized to miss this share of the matches that lie right at the threshold and share the fewest days.
MISS_RATE = 0.01
# A series is irregular if its holes alone would make hashing miss a twin more often than this.
IRREGULAR_MISS_RATE = 0.05

# Expected series per tile of a crowded bucket, and per block in the search for the twins of irregular series.
TILE_SIZE = 256
BLOCK_SIZE = 1024


def _band_span_days(min_shared_days: int) -> int:
    """The days that a band spans: whole weeks that make up about half of the least overlap."""
    return min(7 * math.ceil(min_shared_days / 14), min_shared_days)


def choose_lsh_params(
    series_count: int,
    threshold: float,
    days: int = BACKTEST_DAYS,
    min_shared_days: int = MIN_SHARED_DAYS,
) -> tuple[int, int]:
    """The numbers of bands and of bits per band for so many series, counting on bands inside the least overlap."""
    bits = max(series_count, 2).bit_length() + SPARE_BITS
    stretch = _band_span_days(min_shared_days)
    sign_agreement = 1 - math.acos(threshold) / math.pi
    inside = (min_shared_days - stretch + 1) / days
    return math.ceil(-math.log(MISS_RATE) / sign_agreement**bits / inside), bits


def build_return_vectors(
    series: DataFrame, first_day: date, last_day: date, min_days: int
) -> DataFrame:
    """Per pair that could match at all, its ``returns`` between two days and their ``offsets`` from the first."""
    returns = calendar_returns(
        series.where(F.col("date").between(first_day - timedelta(days=1), last_day))
    )
    vectors = returns.groupBy("pair").agg(
        F.sort_array(F.collect_list(F.datediff("date", F.lit(first_day)))).alias(
            "offsets"
        ),
        collect_sorted_values("log_return", "date").alias("returns"),
    )
    return vectors.where(
        (F.size("returns") >= min_days)
        & (F.array_min("returns") < F.array_max("returns"))
    )


def find_correlated_pairs(
    series: DataFrame,
    last_day: date,
    days: int = BACKTEST_DAYS,
    min_shared_days: int = MIN_SHARED_DAYS,
    threshold: float = 0.9,
    tile_size: int = TILE_SIZE,
) -> DataFrame:
    """Pairs of series whose returns correlate at ``threshold`` or more in the ``days`` up to ``last_day``.

    Every row is a true match with exact figures; a small share of the matches may be missed, the same share for any
    number of series. Calling this runs jobs and leaves the result in the session's shared folder.
    """
    first_day = last_day - timedelta(days=days - 1)
    # Every market that trades from Monday to Friday has returns from Tuesday to Friday.
    common_days = np.isin((np.arange(days) + first_day.weekday()) % 7, (1, 2, 3, 4))
    with workspace(series.sparkSession, "correlation") as keep:
        vectors = build_return_vectors(series, first_day, last_day, min_shared_days)
        vectors = keep(vectors.withColumn("id", F.monotonically_increasing_id()))
        bands, bits = choose_lsh_params(
            vectors.count(), threshold, days, min_shared_days
        )
        seen = similarity.select_band_days(
            days, _band_span_days(min_shared_days), common_days, bands
        )
        coded = keep(
            _compute_lsh_codes(
                repartition_for_compute(vectors, "id"), seen, bits, threshold
            )
        )
        candidates = _bucket_pairs(
            keep(_tiled_buckets(coded.where("not is_irregular"), tile_size))
        )
        if irregular_count := coded.where("is_irregular").count():
            irregular = vectors.join(coded.where("is_irregular"), "id", "semi")
            candidates = candidates.union(
                _block_pairs(irregular, irregular_count, vectors, days, threshold)
            )
        matches = _compute_exact_correlations(
            candidates.select(F.least("a", "b"), F.greatest("a", "b")).toDF("a", "b"),
            vectors,
            days,
        )
        return materialize(
            matches.where(
                (matches.shared_days >= min_shared_days)
                & (matches.correlation >= threshold)
            )
        )


def _compute_lsh_codes(
    vectors: DataFrame, seen: np.ndarray, bits: int, threshold: float
) -> DataFrame:
    """Each series' ``codes``, and whether it would meet a complete twin at the threshold too rarely."""
    needed = -math.log(IRREGULAR_MISS_RATE)

    @F.pandas_udf("codes array<bigint>, is_irregular boolean")
    def hashed(offsets: pd.Series, returns: pd.Series) -> pd.DataFrame:
        dense = similarity.to_dense_matrix(offsets, returns, seen.shape[1])
        sign_agreement = (
            1 - np.arccos(threshold * np.sqrt(similarity.coverage(dense, seen))) / np.pi
        )
        is_irregular = (sign_agreement**bits).sum(axis=1) < needed
        return pd.DataFrame(
            {
                "codes": list(similarity.compute_band_codes(dense, seen, bits)),
                "is_irregular": is_irregular,
            }
        )

    return with_columns_evaluated_once(
        vectors, hashed=hashed("offsets", "returns")
    ).select("id", "hashed.*")


def _tiled_buckets(coded: DataFrame, tile_size: int) -> DataFrame:
    """Each member of a shared bucket, with its ``tile`` and the bucket's number of ``tiles``."""
    members = coded.select("id", F.posexplode("codes").alias("band", "code")).where(
        F.col("code") != similarity.NO_CODE
    )
    members = members.select("id", F.xxhash64("band", "code").alias("bucket"))
    buckets = members.groupBy("bucket").agg(
        F.count("*").alias("count"), F.bit_xor(F.xxhash64("id")).alias("members")
    )
    # Close matches share a bucket in most bands. Of buckets with the same members, one is enough.
    shared = (
        buckets.where("count > 1")
        .groupBy("count", "members")
        .agg(F.min("bucket").alias("bucket"))
    )
    shared = shared.select("bucket", F.ceil(F.col("count") / tile_size).alias("tiles"))
    return members.join(shared, "bucket").withColumn(
        "tile", F.pmod(F.xxhash64("id"), F.col("tiles"))
    )


def _bucket_pairs(places: DataFrame) -> DataFrame:
    """The ids ``a`` and ``b`` that share a bucket. Every two tiles of a bucket are a join key of their own."""
    left = places.selectExpr(
        "bucket", "id as a", "tile as low", "explode(sequence(tile, tiles - 1)) as high"
    )
    right = places.selectExpr(
        "bucket", "id as b", "tile as high", "explode(sequence(0, tile)) as low"
    )
    return (
        left.join(right, ["bucket", "low", "high"])
        .where("low < high or a < b")
        .select("a", "b")
    )


def _block_pairs(
    queries: DataFrame,
    query_count: int,
    vectors: DataFrame,
    days: int,
    threshold: float,
) -> DataFrame:
    """The ids ``a`` of ``queries`` and ``b`` of all ``vectors`` that may match, found block against block."""

    def blocks(rows: DataFrame, own: str, own_count: int, other: str, other_count: int):
        others = F.explode(F.sequence(F.lit(0), F.lit(other_count // BLOCK_SIZE)))
        placed = rows.withColumns(
            {
                own: F.pmod(F.hash("id"), F.lit(own_count // BLOCK_SIZE + 1)),
                other: others,
            }
        )
        return placed.toDF(*placed.columns).groupBy("query_block", "block")

    def compare(left: pd.DataFrame, right: pd.DataFrame) -> pd.DataFrame:
        dense = (
            similarity.to_dense_matrix(side.offsets, side.returns, days)
            for side in (left, right)
        )
        rows, columns = np.nonzero(
            similarity.approximate_correlations(*dense) >= threshold - 1e-3
        )
        return pd.DataFrame({"a": left.id.values[rows], "b": right.id.values[columns]})

    asking = ("query_block", query_count)
    asked = ("block", vectors.count())
    met = blocks(queries, *asking, *asked).cogroup(blocks(vectors, *asked, *asking))
    return met.applyInPandas(compare, "a bigint, b bigint").where("a != b")


def _compute_exact_correlations(
    candidates: DataFrame, vectors: DataFrame, days: int
) -> DataFrame:
    """The names, shared days and exact correlation of each distinct candidate pair."""

    @F.pandas_udf("shared_days bigint, correlation double")
    def correlate(
        x_offsets: pd.Series, x: pd.Series, y_offsets: pd.Series, y: pd.Series
    ) -> pd.DataFrame:
        dense = similarity.to_dense_matrix([*x_offsets, *y_offsets], [*x, *y], days)
        rows = np.arange(len(x))
        shared, correlation = similarity.correlate(dense, rows, rows + len(x))
        return pd.DataFrame({"shared_days": shared, "correlation": correlation})

    pairs = candidates.distinct()
    for side in ("a", "b"):
        columns = (
            f"{name} as {name}_{side}" for name in ("pair", "offsets", "returns")
        )
        pairs = pairs.join(vectors.selectExpr(f"id as {side}", *columns), side)
    names = (
        F.least("pair_a", "pair_b").alias("pair_a"),
        F.greatest("pair_a", "pair_b").alias("pair_b"),
    )
    figures = correlate("offsets_a", "returns_a", "offsets_b", "returns_b")
    return with_columns_evaluated_once(pairs, figures=figures).select(
        *names, "figures.*"
    )
