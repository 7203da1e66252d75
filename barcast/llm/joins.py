"""Join helpers that avoid shuffling document text where possible and salt skewed keys."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

BROADCAST_ROWS = 1_000_000
# Maximum Bloom filter size, in 64-bit cells (one per row). At capacity, the false positive rate is about 1 in 7.
SCREEN_CELLS = 2**21
SCREENED_ROWS = 16 * SCREEN_CELLS
# Only the most frequent keys are salted. Any key outside the top HOT_KEYS has less than 1 / HOT_KEYS of the rows.
HOT_KEYS = 10_000
ROWS_PER_SALT = 200
MAX_SALTS = 4096


def broadcast_if_small(df: DataFrame, source_df: DataFrame | None = None) -> DataFrame:
    """Add a broadcast hint to ``df`` if the row count is at most ``BROADCAST_ROWS``. Otherwise its join shuffles.

    Counts ``df`` or, if given, the ``source_df`` it aggregates. The counted table must be materialized and fixed-width.
    """
    return (
        F.broadcast(df)
        if (df if source_df is None else source_df).count() <= BROADCAST_ROWS
        else df
    )


def _bloom_position(key: Column) -> tuple[Column, Column]:
    """Return a key's Bloom filter cell and the mask of its two bits within that cell."""
    key_hash = F.xxhash64(key)
    one = F.lit(1).cast("long")
    bit_positions = (
        F.shiftright(key_hash, shift).bitwiseAND(63).cast("int") for shift in (52, 58)
    )
    first_bit, second_bit = (
        F.call_function("shiftleft", one, pos) for pos in bit_positions
    )
    return F.pmod(key_hash, F.lit(SCREEN_CELLS)), first_bit.bitwiseOR(second_bit)


def _build_bloom_filter(
    lookup_df: DataFrame, on: str, key: Column
) -> tuple[DataFrame, Column]:
    """Return a Bloom filter over column ``on`` of ``lookup_df``, and the join condition that probes it for ``key``."""
    cell, mask = _bloom_position(F.col(on))
    bloom_df = F.broadcast(
        lookup_df.groupBy(cell.alias("_cell")).agg(
            F.bitwise_not(F.bit_or(mask)).alias("_unset")
        )
    )
    cell, mask = _bloom_position(key)
    return bloom_df, (cell == bloom_df["_cell"]) & (
        mask.bitwiseAND(bloom_df["_unset"]) == 0
    )


def screened(df: DataFrame, lookup_df: DataFrame, on: str) -> DataFrame:
    """Prefilter ``df`` to the keys in the materialized ``lookup_df``, without shuffling ``df``.

    All matching rows are kept. The false positive rate grows with the size of ``lookup_df``.
    """
    lookup_count = lookup_df.count()
    if lookup_count <= BROADCAST_ROWS:
        return df.join(F.broadcast(lookup_df), on, "left_semi")
    return (
        df.join(*_build_bloom_filter(lookup_df, on, F.col(on)), "left_semi")
        if lookup_count <= SCREENED_ROWS
        else df
    )


def bloom_filtered_join(
    df: DataFrame,
    lookup_df: DataFrame,
    on: str,
    how: str = "inner",
    key: Column | None = None,
) -> DataFrame:
    """Run a selective ``inner``, ``left_semi`` or ``left_anti`` join of a large ``df`` to a materialized lookup table.

    Column ``on`` of ``lookup_df`` is matched to ``key``, by default the same column of ``df``, and must have the same
    type. A small, fixed-width lookup table is broadcast. For a larger one, a blocked Bloom filter of bounded size is
    built, and only rows that pass it are shuffled for the exact join. A table that would saturate the filter is joined
    directly. All three strategies return the same rows.
    """
    if how not in ("inner", "left_semi", "left_anti"):
        raise ValueError(f"a {how} join cannot be screened")
    key, lookup_count = F.col(on) if key is None else key, lookup_df.count()

    def join_exact(candidates: DataFrame) -> DataFrame:
        keys = (
            F.broadcast(lookup_df) if lookup_count <= BROADCAST_ROWS else lookup_df
        ).withColumnRenamed(on, "_listed")
        joined = candidates.join(keys, key == keys["_listed"], how)
        return joined.drop("_listed") if how == "inner" else joined

    if not BROADCAST_ROWS < lookup_count <= SCREENED_ROWS:
        return join_exact(df)
    bloom_df, might_contain = _build_bloom_filter(lookup_df, on, key)
    joined = join_exact(df.join(bloom_df, might_contain, "left_semi"))
    return (
        joined.union(df.join(bloom_df, might_contain, "left_anti"))
        if how == "left_anti"
        else joined
    )


def salted_join(
    df: DataFrame,
    lookup_df: DataFrame,
    key: str,
    salt_cols: Sequence[Column | str],
    how: str = "inner",
    sizes: DataFrame | None = None,
) -> DataFrame:
    """Join ``df`` to ``lookup_df``, which has few rows per ``key``, salting hot keys to avoid skew.

    ``sizes``, by default ``lookup_df``, is a materialized, fixed-width table of each key and its row count in ``df``
    (``size``). Rows with a hot key are salted by a hash of ``salt_cols``, and its lookup rows are replicated per salt.
    """
    skewed_keys = (lookup_df if sizes is None else sizes).filter(
        F.col("size") > ROWS_PER_SALT
    )
    salts = F.least(F.ceil(F.col("size") / ROWS_PER_SALT), F.lit(MAX_SALTS)).cast("int")
    hot_keys = F.broadcast(
        skewed_keys.orderBy(F.desc("size"), key)
        .limit(HOT_KEYS)
        .select(key, salts.alias("_salts"))
    )
    num_salts = F.coalesce("_salts", F.lit(1))
    salted = df.join(hot_keys, key, "left").withColumn(
        "_salt", F.pmod(F.hash(*salt_cols), num_salts)
    )
    replicated = lookup_df.join(hot_keys, key, "left").withColumn(
        "_salt", F.explode(F.sequence(F.lit(0), num_salts - 1))
    )
    return (
        salted.drop("_salts")
        .join(replicated.drop("_salts"), [key, "_salt"], how)
        .drop("_salt")
    )
