"""Base class for streaming jobs, with helpers to read file streams and replay stored tables through a job."""

from abc import ABC, abstractmethod

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from barcast.operators.rows import task_count
from barcast.scratch import cached, scratch_path
from barcast.sources import files
from barcast.sources.store import Store
from barcast.sources.tables import get_parquet_options

REPLAY_BATCHES = 3


def _clone_session(spark: SparkSession, shuffle_partitions: int) -> SparkSession:
    """Create a session with the configuration of ``spark``, overriding the number of shuffle partitions."""
    session = spark.newSession()
    for key, value in {
        **spark.conf.getAll,
        "spark.sql.shuffle.partitions": shuffle_partitions,
    }.items():
        if session.conf.isModifiable(key):
            session.conf.set(key, value)
    return session


class StreamJob(ABC):
    """Base class for jobs that stream one or more sources into a store's tables and checkpoint to the same store."""

    name: str

    def __init__(self, store: Store):
        self.store = store

    def transform(self, *sources: DataFrame) -> DataFrame:
        """Build the streaming part of the plan. For aggregations, each micro-batch contains the updated groups."""
        (source,) = sources
        return source

    @abstractmethod
    def apply(self, batch: DataFrame, batch_id: int) -> None:
        """Apply one micro-batch to the target tables. Implementations must be idempotent."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the job's output for the micro-batches processed so far."""

    def start(self, *sources: DataFrame, interval: str | None = None) -> StreamingQuery:
        """Start the query from its checkpoint. Without an ``interval``, it stops after processing all available data.

        The query runs in its sources' session. Stateful queries keep their initial number of shuffle partitions.
        """
        writer = (
            self.transform(*sources)
            .writeStream.outputMode("update")
            .foreachBatch(self._sink)
        )
        writer = (
            writer.trigger(processingTime=interval)
            if interval
            else writer.trigger(availableNow=True)
        )
        return writer.option(
            "checkpointLocation", self.store.path(f"checkpoints/{self.name}")
        ).start()

    def _sink(self, batch: DataFrame, batch_id: int) -> None:
        # Spark 4.1 cannot directly cache a sort aggregate's batch. A non-trivial projection clears its output ordering.
        with cached(batch.withColumn("batch_id", F.lit(batch_id))) as cached_batch:
            self.apply(cached_batch.drop("batch_id"), batch_id)


def read_stream(
    spark: SparkSession,
    path: str,
    schema: StructType | str,
    max_bytes_per_batch: int | None = None,
) -> DataFrame:
    """Stream Parquet files from ``path`` and its subdirectories using an explicit schema."""
    reader = spark.readStream.schema(schema).option("recursiveFileLookup", "true")
    if max_bytes_per_batch is not None:
        reader = reader.option("maxBytesPerTrigger", max_bytes_per_batch)
    return reader.parquet(path)


def replay(
    job: StreamJob, *tables: DataFrame, batch: Column | None = None
) -> DataFrame:
    """Replay entire tables through a job in micro-batches, restarting it between batches, and return its result.

    ``batch`` assigns each row a batch number. By default, rows are assigned by hash, so they arrive out of
    event-time order.
    """
    spark = job.store.spark
    replay_dirs = [scratch_path(spark, "replay") for _ in tables]
    for table, path in zip(tables, replay_dirs):
        batch_number = (
            F.pmod(F.xxhash64(*table.columns), F.lit(REPLAY_BATCHES))
            if batch is None
            else batch
        )
        writer = table.withColumn("batch", batch_number).write.options(
            **get_parquet_options(table)
        )
        writer.partitionBy("batch").parquet(f"{path}/waiting")
        files.make_folder(spark, f"{path}/landed")

    session = _clone_session(spark, max(map(task_count, tables)))
    sources = [
        read_stream(session, f"{path}/landed", table.schema)
        for table, path in zip(tables, replay_dirs)
    ]
    pending_batches = {
        path: files.children(spark, f"{path}/waiting") for path in replay_dirs
    }
    for batch_dir in sorted(
        set().union(*pending_batches.values()),
        key=lambda name: int(name.partition("=")[2]),
    ):
        for path in replay_dirs:
            if batch_dir in pending_batches[path]:
                files.move_into(spark, f"{path}/waiting/{batch_dir}", f"{path}/landed")
        job.start(*sources).awaitTermination()
    return job.result()
