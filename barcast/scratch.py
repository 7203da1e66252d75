"""Scratch storage in the shared directory configured by ``spark.checkpoint.dir``."""

import re
import tempfile
import uuid
from collections.abc import Callable, Iterator
from contextlib import AbstractContextManager, contextmanager

from pyspark.sql import DataFrame, SparkSession

from barcast.sources import files

Materializer = Callable[..., DataFrame]


def get_checkpoint_dir(spark: SparkSession) -> str:
    """Return the session's checkpoint directory, falling back to a temporary one only in local mode."""
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if not re.fullmatch(r"local(\[.*\])?", sc.master):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that all executors can reach"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="barcast-"))
    return sc.getCheckpointDir()


def scratch_path(spark: SparkSession, purpose: str) -> str:
    """Return a unique path under the checkpoint directory."""
    return f"{get_checkpoint_dir(spark)}/barcast-{purpose}-{uuid.uuid4().hex}"


@contextmanager
def setting(spark: SparkSession, name: str, value: str) -> Iterator[None]:
    """Temporarily override a session config value for the actions inside the block."""
    previous_value = spark.conf.get(name, None)
    spark.conf.set(name, value)
    try:
        yield
    finally:
        if previous_value is None:
            spark.conf.unset(name)
        else:
            spark.conf.set(name, previous_value)


def eager_shuffle_cleanup(spark: SparkSession) -> AbstractContextManager[None]:
    """Delete shuffle files after each action instead of waiting for garbage collection."""
    return setting(
        spark, "spark.sql.classic.shuffleDependency.fileCleanup.enabled", "true"
    )


def prefer_shuffled_hash_join(spark: SparkSession) -> AbstractContextManager[None]:
    """Prefer shuffled hash join over sort-merge join when no build-side partition exceeds the advisory size."""
    advisory_size = spark.conf.get("spark.sql.adaptive.advisoryPartitionSizeInBytes")
    return setting(
        spark, "spark.sql.adaptive.maxShuffledHashJoinLocalMapThreshold", advisory_size
    )


def materialize_to_parquet(rows: DataFrame, path: str, **options: str) -> DataFrame:
    """Write rows to a new ``path``, with the given Parquet ``options``, and read them back."""
    rows.write.options(**options).parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def materialize(rows: DataFrame, **options: str) -> DataFrame:
    """Materialize a DataFrame in the checkpoint directory to truncate lineage and survive executor loss."""
    return materialize_to_parquet(
        rows, scratch_path(rows.sparkSession, "rows"), **options
    )


@contextmanager
def workspace(spark: SparkSession, purpose: str) -> Iterator[Materializer]:
    """Yield a function like ``materialize`` for a job's intermediate tables, which are deleted on exit."""
    with files.temporary_folder(
        spark, get_checkpoint_dir(spark), f"barcast-{purpose}"
    ) as temp_dir:
        yield lambda rows, **options: materialize_to_parquet(
            rows, f"{temp_dir}/{uuid.uuid4().hex}", **options
        )


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Cache a DataFrame for reuse within the context. Lost blocks are recomputed from lineage."""
    if rows.is_cached:
        yield rows
        return
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()
