"""Stable, balanced assignment of documents to shards using Maglev consistent hashing.

The Maglev lookup table (Eisenbud et al., 2016) depends only on the list of shards, so it is built once and
broadcast. Assigning a document takes one hash and one lookup in the JVM, with no shuffle.
"""

import hashlib
import itertools
import math
from collections.abc import Iterable, Iterator

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

SHARDS = range(256)
TABLE_SIZE = 65_537
MAX_TABLE_SIZE = 2**21


def _slot_permutation(shard: int, size: int) -> Iterator[int]:
    """Return all slots in the shard's preference order. The size is prime, so any stride visits every slot."""
    digest = hashlib.sha256(str(shard).encode()).digest()
    offset = int.from_bytes(digest[:8]) % size
    stride = int.from_bytes(digest[8:16]) % (size - 1) + 1
    return ((offset + i * stride) % size for i in range(size))


def build_maglev_table(shards: Iterable[int], size: int = TABLE_SIZE) -> list[int]:
    """Return the shard for each slot, assigning each shard its most preferred free slot in round-robin order.

    Slot counts per shard therefore differ by at most one. With at least 100 slots per shard, adding or removing
    a shard reassigns few slots among the other shards.
    """
    shards = sorted(set(shards))
    if not 2 <= size <= MAX_TABLE_SIZE or any(
        size % factor == 0 for factor in range(2, math.isqrt(size) + 1)
    ):
        raise ValueError(
            f"the table size must be a prime of at most {MAX_TABLE_SIZE}, not {size}"
        )
    if not 1 <= len(shards) <= size:
        raise ValueError(
            f"a table of {size} slots takes 1 to {size} shards, not {len(shards)}"
        )
    preferences = {shard: _slot_permutation(shard, size) for shard in shards}
    slot_to_shard: dict[int, int] = {}
    for shard in itertools.islice(itertools.cycle(shards), size):
        slot_to_shard[
            next(slot for slot in preferences[shard] if slot not in slot_to_shard)
        ] = shard
    return [slot_to_shard[slot] for slot in range(size)]


def build_lookup_table(
    spark: SparkSession, shards: Iterable[int] = SHARDS, size: int = TABLE_SIZE
) -> DataFrame:
    """Return the Maglev table as ``slot`` and ``shard`` columns, embedded in the query plan as a single literal."""
    shard_ids = F.split(
        F.lit(",".join(map(str, build_maglev_table(shards, size)))), ","
    ).cast("array<int>")
    return spark.range(1, numPartitions=1).select(
        F.posexplode(shard_ids).alias("slot", "shard")
    )


def assign_shards(
    docs: DataFrame,
    shards: Iterable[int] = SHARDS,
    key: str = "doc_id",
    table_size: int = TABLE_SIZE,
) -> DataFrame:
    """Add ``slot`` and ``shard`` columns, replacing any existing columns with those names.

    Assignment depends only on the key, so texts may be null, empty or of any length. Rows with the same key,
    including a null key, go to the same shard. Empty input returns no rows.
    """
    lookup = F.broadcast(build_lookup_table(docs.sparkSession, shards, table_size))
    with_slot = docs.withColumn(
        "slot", F.pmod(F.xxhash64(key), F.lit(table_size)).cast("int")
    ).drop("shard")
    return with_slot.join(lookup, with_slot["slot"] == lookup["slot"], "left").drop(
        lookup["slot"]
    )


def plan_shard_moves(
    docs: DataFrame,
    before: Iterable[int],
    after: Iterable[int],
    key: str = "doc_id",
    table_size: int = TABLE_SIZE,
) -> DataFrame:
    """Return the keys that a new shard list would reassign, with their ``old_shard`` and new ``shard``."""
    old_df = assign_shards(docs.select(key), before, key, table_size).withColumnRenamed(
        "shard", "old_shard"
    )
    return (
        assign_shards(old_df, after, key, table_size)
        .filter("shard != old_shard")
        .select(key, "old_shard", "shard")
    )


def write_shards(
    docs: DataFrame,
    path: str,
    shards: Iterable[int] = SHARDS,
    key: str = "doc_id",
    table_size: int = TABLE_SIZE,
) -> DataFrame:
    """Write Parquet partitioned by shard to a new ``path`` and return ``shard``, ``n_rows`` and ``n_files``.

    Rows in each file are sorted by key hash to interleave sources. An oversized shard is split across several tasks.
    """
    sharded = assign_shards(docs, shards, key, table_size)
    sharded.hint("rebalance", "shard").sortWithinPartitions(
        "shard", F.xxhash64(key)
    ).write.parquet(path, partitionBy="shard")
    files = (
        docs.sparkSession.read.schema(sharded.schema)
        .parquet(path)
        .groupBy("shard", "_metadata.file_path")
        .count()
    )
    return files.groupBy("shard").agg(
        F.sum("count").alias("n_rows"), F.count("*").alias("n_files")
    )
