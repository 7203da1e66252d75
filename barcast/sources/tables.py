"""Parquet storage: partition-overwrite tables, append-only run logs and merge-on-read tables.

All table types assume a single writer at a time.
"""

import re
import uuid
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import cached_property
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, DataFrameReader, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from barcast.operators.rows import broadcast_if_small
from barcast.scratch import Materializer, cached, setting
from barcast.sources import files

# Initial lookback window for finding the rows that precede a change.
LEAD_IN_DAYS = 31
MAX_AMENDMENTS = 32
# Cap the input of each write task, since sorting rows takes about ten times their shuffle size in memory.
SHUFFLED_BYTES_PER_TASK = 16 * 2**20
TASK_SIZE = "spark.sql.adaptive.advisoryPartitionSizeInBytes"

Reduction = Callable[[DataFrame], DataFrame]


def get_parquet_options(df: DataFrame) -> dict[str, str]:
    """Return Parquet write options. Prices and returns rarely repeat, so doubles skip costly dictionary encoding."""
    encoding_options = {
        f"parquet.enable.dictionary#{name}": "false"
        for name, dtype in df.dtypes
        if dtype == "double"
    }
    return {"compression": "zstd", **encoding_options}


class PartitionColumn(NamedTuple):
    """A partition column: either ``source`` itself, or a column named ``alias`` derived from it by ``rule``."""

    source: str
    alias: str | None = None
    rule: Callable[[Column], Column] | None = None

    @property
    def name(self) -> str:
        return self.alias or self.source

    @property
    def value(self) -> Column:
        return self.value_of(F.col(self.source))

    def value_of(self, source: Column) -> Column:
        """Return the partition value, as a string, for a source column value."""
        return (self.rule(source) if self.rule else source).cast("string")


@dataclass(frozen=True)
class _Dataset:
    spark: SparkSession
    path: str
    ddl: str

    @cached_property
    def schema(self) -> StructType:
        return StructType.fromDDL(self.ddl)

    def _conform(self, df: DataFrame, *extra_exprs: str) -> DataFrame:
        casts = [
            f"cast(`{field.name}` as {field.dataType.simpleString()}) `{field.name}`"
            for field in self.schema
        ]
        return df.selectExpr(*casts, *extra_exprs)


@dataclass(frozen=True)
class Table(_Dataset):
    """A partitioned Parquet table where a write rewrites only the partitions that contain its keys.

    ``layout`` lists the partition columns and ``order`` the sort columns within files; none of them may be null.
    Writes use dynamic partition overwrite: new files go to a hidden staging directory and the old ones remain until
    every task has succeeded, so lost executors and failed jobs leave the table unchanged.

    Before a write, rows are rebalanced by ``shuffle_by``: small groups are coalesced and large ones are split.
    For skewed tables, joins are salted to spread each key across ``salts`` tasks.
    """

    layout: Sequence[PartitionColumn]
    order: Sequence[str]
    shuffle_by: Sequence[str]
    salts: int = 1

    @property
    def folders(self) -> list[str]:
        return [part_col.name for part_col in self.layout]

    def exists(self) -> bool:
        """Return whether any row has ever been written."""
        return files.has_children(self.spark, self.path)

    def read(self) -> DataFrame:
        """Read all rows. Returns an empty DataFrame if the table has never been written."""
        return self._rows(self._scan())

    def read_matching(
        self, keys: DataFrame, partition_filter: Column | None = None
    ) -> DataFrame:
        """Read the rows that match a row of ``keys`` on all of its columns, pruning unrelated partitions.

        Partitions that do not satisfy ``partition_filter`` are also pruned.
        """
        scan = self._scan_near(keys)
        return self.match(
            self._rows(
                scan if partition_filter is None else scan.filter(partition_filter)
            ),
            keys,
            "semi",
        )

    def match(self, df: DataFrame, keys: DataFrame, how: str) -> DataFrame:
        """Apply a null-safe ``semi`` or ``anti`` join between rows of this table and distinct ``keys``."""
        keys_df = keys.toDF(*(f"listed_{name}" for name in keys.columns))
        conditions = [
            f"`{name}` {'=' if name in self.order else '<=>'} `listed_{name}`"
            for name in keys.columns
        ]
        if self.salts > 1:
            keys_df = keys_df.withColumn(
                "salt", F.explode(F.sequence(F.lit(0), F.lit(self.salts - 1)))
            )
            conditions.append(
                f"pmod(hash(`{'`, `'.join(self.order)}`), {self.salts}) = salt"
            )
        return df.join(keys_df, F.expr(" and ".join(conditions)), how)

    def written_after(
        self, column: str, cutoff_micros: int
    ) -> tuple[list[str], int | None]:
        """Return the partition ``column`` values with files newer than the cutoff, and the latest modification time."""
        modified_at = F.col("_metadata.file_modification_time")
        newer_df = self._scan().filter(
            modified_at > F.timestamp_micros(F.lit(cutoff_micros))
        )
        return tuple(
            newer_df.agg(
                F.collect_set(F.ifnull(column, F.lit(""))),
                F.unix_micros(F.max(modified_at)),
            ).first()
        )

    def read_values(self, column: str, values: Sequence) -> DataFrame:
        """Read the rows whose ``column`` is in a short list of ``values``, pruning partitions and row groups."""
        scan = self._scan()
        dtype = self.schema[column].dataType
        for part_col in (
            part_col for part_col in self.layout if part_col.source == column
        ):
            partition_values = [
                part_col.value_of(F.lit(value).cast(dtype)) for value in values
            ]
            scan = scan.filter(
                F.ifnull(part_col.name, F.lit("")).isin(partition_values)
            )
        return self._rows(scan).filter(F.col(column).isin(list(values)))

    def recover(self) -> None:
        """Complete a write whose application crashed while committing partitions. Runs before every write.

        Spark marks its staging directory as complete before modifying the table, then moves the partitions out one
        at a time. The partitions left in staging are exactly those that still need to be committed.
        """
        for staging_dir in files.glob_parent_folders(
            self.spark, f"{self.path}/.spark-staging-*/_SUCCESS"
        ):
            if files.has_children(self.spark, staging_dir) and not files.exists(
                self.spark, f"{staging_dir}/_RECOVERED"
            ):
                self._save(self._reader().parquet(staging_dir), "overwrite")
                files.touch(self.spark, f"{staging_dir}/_RECOVERED")

    def insert_missing(self, df: DataFrame, keys: Sequence[str]) -> int:
        """Append rows whose ``keys`` are not in the table, leaving existing files untouched. Returns their count."""
        self.recover()
        if not self.exists():
            return self._write(df, mode="append")["rows"]
        with cached(df) as incoming_df:
            existing_df = self._rows(self._scan_near(incoming_df.select(*keys)))
            return self._write(
                incoming_df.join(existing_df, list(keys), "anti"), mode="append"
            )["rows"]

    def replace(
        self, df: DataFrame, keys: Sequence[str], scope: DataFrame | None = None
    ) -> int:
        """Write ``df``, replacing all existing rows with the same ``keys``. Returns the number of new rows.

        ``scope`` lists the processed keys and must include every key in ``df``. Existing rows are deleted for any
        processed key that has no new rows. With a scope, ``df`` is computed once and does not need to be cached.
        """
        self.recover()
        if not self.exists():
            return self._write(df)["rows"]
        if scope is None:
            with cached(df) as incoming_df:
                return self.replace(incoming_df, keys, scope=incoming_df)

        processed_keys = scope.select(*keys)
        scan = self._scan_near(processed_keys)
        return self._rewrite(
            scan, df, self.match(self._rows(scan), processed_keys.distinct(), "anti")
        )

    def _rewrite(
        self, scan: DataFrame, new_df: DataFrame, retained_df: DataFrame
    ) -> int:
        """Overwrite the partitions covered by ``scan`` with the union of ``new_df`` and ``retained_df``."""
        metrics = self._write(new_df, retained_df)
        # Dynamic overwrite skips partitions that receive no rows, so clear them with a null placeholder row.
        stale_df = scan.filter(~_in_partitions(self.folders, metrics["folders"]))
        if not stale_df.isEmpty():
            placeholder_df = stale_df.select(*self.folders).distinct()
            self._save(
                placeholder_df.unionByName(scan.limit(0), allowMissingColumns=True),
                "overwrite",
            )
        return metrics["rows"]

    def merge(
        self,
        df: DataFrame,
        resolve: Reduction,
        pre_reduce: Reduction | None = None,
        scope: DataFrame | None = None,
    ) -> None:
        """Upsert ``df``. ``resolve`` reduces the union of existing and new rows to the rows to keep.

        Conflicting rows must belong to the same partition. New rows are first reduced on their own to avoid skew,
        using ``resolve`` or, if given, the cheaper ``pre_reduce``. Passing a ``scope`` with a row for every
        affected partition avoids an extra pass over ``df``.
        """
        self.recover()
        merged_df = (pre_reduce or resolve)(self._conform(df))
        if self.exists():
            scan = self._scan_near(df if scope is None else scope)
            merged_df = resolve(self._combine(merged_df, self._rows(scan)))
        elif pre_reduce:
            merged_df = resolve(self._distribute(merged_df))
        self._save(self._placed(merged_df).drop("is_new"), "overwrite")

    def _combine(self, new_df: DataFrame, existing_df: DataFrame) -> DataFrame:
        return new_df.unionByName(existing_df)

    def _distribute(self, df: DataFrame) -> DataFrame:
        if df.sparkSession.conf.get("spark.sql.adaptive.enabled").lower() == "true":
            return df.hint("rebalance", *self.shuffle_by)
        # Rebalancing requires AQE, which stateful streams disable. Range partitioning costs an extra sampling pass.
        return df.repartitionByRange(*self.folders, *self.order)

    def _reader(self) -> DataFrameReader:
        derived_fields = [
            f"{part_col.name} string" for part_col in self.layout if part_col.rule
        ]
        return self.spark.read.schema(", ".join([self.ddl, *derived_fields]))

    def _scan(self) -> DataFrame:
        scan = self._reader().parquet(*([self.path] if self.exists() else []))
        unknown_cols = set(scan.columns) - {*self.schema.names, *self.folders}
        if unknown_cols:
            raise ValueError(
                f"{self.path} was written with another layout: it has folders by {sorted(unknown_cols)}"
            )
        return scan

    def _scan_near(self, df: DataFrame) -> DataFrame:
        """Scan only the partitions that rows of ``df`` can belong to. Only partition keys are collected."""
        part_cols = [
            part_col for part_col in self.layout if part_col.source in df.columns
        ]
        if not part_cols:
            return self._scan()
        partition_keys = df.agg(
            F.collect_set(
                _build_partition_key([part_col.value for part_col in part_cols])
            )
        ).first()[0]
        return self._scan().filter(
            _in_partitions([part_col.name for part_col in part_cols], partition_keys)
        )

    def _rows(self, scan: DataFrame) -> DataFrame:
        non_null_col = next(name for name in self.order if name not in self.folders)
        # Spark writes empty strings to the null partition. Partition columns are never null, so convert them back.
        partition_exprs = {
            name: f"ifnull(`{name}`, '') `{name}`" for name in self.folders
        }
        columns = [partition_exprs.get(name, f"`{name}`") for name in self.schema.names]
        return scan.filter(f"`{non_null_col}` is not null").selectExpr(*columns)

    def _placed(
        self, new_df: DataFrame, retained_df: DataFrame | None = None
    ) -> DataFrame:
        output_df = self._conform(new_df, "true as is_new")
        if retained_df is not None:
            output_df = output_df.union(self._conform(retained_df, "false as is_new"))
        derived_cols = {
            part_col.name: part_col.value for part_col in self.layout if part_col.rule
        }
        return self._distribute(output_df.withColumns(derived_cols))

    def _write(
        self,
        new_df: DataFrame,
        retained_df: DataFrame | None = None,
        mode: str = "overwrite",
    ) -> dict:
        """Write and return the new row count (``rows``) and, with ``retained_df``, partitions written (``folders``)."""
        metrics = [F.expr("count_if(is_new) as rows")]
        observation = Observation()
        if retained_df is not None:
            metrics.append(
                F.collect_set(_build_partition_key(self.folders)).alias("folders")
            )
        self._save(
            self._placed(new_df, retained_df)
            .observe(observation, *metrics)
            .drop("is_new"),
            mode,
        )
        return observation.get

    def _save(self, df: DataFrame, mode: str) -> None:
        sorted_df = df.sortWithinPartitions(
            *dict.fromkeys([*self.folders, *self.order])
        )
        writer = sorted_df.write.mode(mode).options(
            partitionOverwriteMode="dynamic", **get_parquet_options(df)
        )
        session = df.sparkSession
        advisory_bytes = session._jvm.org.apache.spark.util.Utils.byteStringAsBytes(
            session.conf.get(TASK_SIZE, "64m")
        )
        with setting(
            session, TASK_SIZE, str(min(advisory_bytes, SHUFFLED_BYTES_PER_TASK))
        ):
            writer.partitionBy(*self.folders).parquet(self.path)


@dataclass(frozen=True)
class CalendarTable(Table):
    """A table partitioned by pair and then year. It has at most one row per pair and day, so no pair causes skew.

    An update by pair and date rewrites only the affected years. Rows can be hash-partitioned by pair without
    splitting; Spark eliminates that shuffle after a window partitioned by pair, and a merge needs no additional
    shuffle for existing rows. ``tasks`` sets the number of shuffle partitions and defaults to the session's setting.
    """

    tasks: int | None = None

    def read_from(self, start_dates: DataFrame) -> DataFrame:
        """Read each ``pair`` in ``start_dates`` from its ``since`` date onward, pruning earlier years."""
        scan, bounds_df = self._scan_from(start_dates)
        return self._rows(scan).join(bounds_df, _since_join_condition(), "semi")

    def replace_from(self, df: DataFrame, start_dates: DataFrame) -> int:
        """Replace the rows selected by ``read_from`` with ``df``. Returns the number of new rows actually written.

        Existing and new rows are compared on the executors using a 64-bit checksum per partition, and only changed
        partitions are rewritten. ``df`` is computed twice.
        """
        self.recover()
        if not self.exists():
            return self._write(df)["rows"]
        (series, year), (scan, bounds_df) = self.layout, self._scan_from(start_dates)
        combined_df = self._conform(df).union(
            self._rows(scan).join(bounds_df, _since_join_condition(), "semi")
        )
        # xxhash64 ignores nulls, so also hash a null indicator for each column.
        checksum = F.bit_xor(
            F.xxhash64(*combined_df.columns, *map(F.isnull, combined_df.columns))
        ).alias("difference")
        checksums = combined_df.groupBy(
            series.value.alias("series"), F.trunc("date", "year").alias("date")
        ).agg(checksum)
        changed_df = checksums.filter("difference != 0").select(
            _build_partition_key(["series", year.value])
        )
        changed_keys = [partition_key for (partition_key,) in changed_df.collect()]
        if not changed_keys:
            return 0
        changed_scan = self._scan().filter(_in_partitions(self.folders, changed_keys))
        retained_df = self._distribute(
            self._rows(changed_scan).join(bounds_df, _since_join_condition(), "anti")
        )
        return self._rewrite(
            changed_scan,
            df.filter(
                _build_partition_key([series.value, year.value]).isin(changed_keys)
            ),
            retained_df,
        )

    def _scan_from(self, start_dates: DataFrame) -> tuple[DataFrame, DataFrame]:
        """Return a scan pruned by ``start_dates``, and the start dates aliased for ``_since_join_condition``."""
        series, year = self.layout
        first_year = F.min(year.value_of(F.col("since")))
        buckets, first_year, pair_count = start_dates.agg(
            F.collect_set(series.value), first_year, F.count("*")
        ).first()
        scan = self._scan().filter(
            _in_partitions([series.name], buckets) & (F.col(year.name) >= first_year)
        )
        return scan, broadcast_if_small(
            start_dates.selectExpr("pair as listed_pair", "since"), pair_count
        )

    def read_with_lead_in(
        self,
        start_dates: DataFrame,
        min_rows: int,
        counted: Column,
        materialize: Materializer,
    ) -> DataFrame:
        """Like ``read_from``, but look back over at least ``min_rows`` earlier rows that satisfy ``counted``.

        Full history is read only for pairs with too few such rows in the lookback window. One pass finds these pairs
        and ``materialize`` persists them, so that the result reads each file at most once.
        """
        (_, year), lookback_starts = self.layout, start_dates.withColumn(
            "since", F.date_sub("since", LEAD_IN_DAYS)
        )
        scan, bounds_df = self._scan_from(lookback_starts)
        in_lookback = _since_join_condition() & (
            F.datediff("date", "since") < LEAD_IN_DAYS
        )
        lookback_df = (
            self._rows(scan).filter(counted).join(bounds_df, in_lookback, "semi")
        )
        covered_pairs = (
            lookback_df.groupBy("pair").count().filter(F.col("count") >= min_rows)
        )
        coverage_df = materialize(lookback_starts.join(covered_pairs, "pair", "left"))
        is_uncovered = F.isnull("count")

        first_year, uncovered_count = coverage_df.agg(
            year.value_of(F.min("since")), F.count_if(is_uncovered)
        ).first()
        if not uncovered_count:
            return self.read_from(coverage_df)
        first_day = F.lit(first_year).cast("date")
        recent_df = self.read_from(
            coverage_df.withColumn(
                "since", F.when(is_uncovered, first_day).otherwise(F.col("since"))
            )
        )
        uncovered_pairs = broadcast_if_small(
            coverage_df.filter(is_uncovered).select("pair"), uncovered_count
        )
        return recent_df.unionByName(
            self.read_matching(
                uncovered_pairs, F.col(year.name).cast("date") < first_day
            )
        )

    def in_file_order(
        self, reducer: Callable[[DataFrame, Sequence[str]], DataFrame]
    ) -> Reduction:
        """Build a ``resolve`` function for ``merge`` whose sort the write reuses, so tasks buffer rows only once.

        ``reducer`` must group rows by the keys passed to it and then by date.
        """
        derived_cols = {
            part_col.name: part_col.value for part_col in self.layout if part_col.rule
        }
        return lambda df: reducer(
            df.withColumns(derived_cols), list(dict.fromkeys([*self.folders, "pair"]))
        )

    def _placed(
        self, new_df: DataFrame, retained_df: DataFrame | None = None
    ) -> DataFrame:
        # Rows from ``in_file_order`` are already partitioned and sorted. Recomputing partition columns adds a sort.
        if retained_df is None and set(self.folders) <= set(new_df.columns):
            return new_df.withColumn("is_new", F.lit(True))
        return super()._placed(new_df, retained_df)

    def _combine(self, new_df: DataFrame, existing_df: DataFrame) -> DataFrame:
        return self._distribute(new_df.unionByName(existing_df))

    def _distribute(self, df: DataFrame) -> DataFrame:
        return (
            df.repartition(self.tasks, *self.shuffle_by)
            if self.tasks
            else df.repartition(*self.shuffle_by)
        )


def _since_join_condition() -> Column:
    return F.expr("pair = listed_pair and date >= since")


def _build_partition_key(values: Sequence[Column | str]) -> Column:
    """Concatenate partition column values into a string that identifies the partition."""
    return F.array_join(F.array(*values), "\x1f", "")


def _in_partitions(columns: Sequence[str], partition_keys: list[str]) -> Column:
    return _build_partition_key(columns).isin(partition_keys)


@dataclass(frozen=True)
class RunLog(_Dataset):
    """An append-only Parquet table with exactly-once writes per run.

    Each attempt writes to its own directory, and only directories with Spark's ``_SUCCESS`` marker are read.
    Partial output from failed attempts is therefore never visible, and nothing is ever overwritten.
    """

    def has(self, run_name: str) -> bool:
        """Return whether the run has been committed."""
        return bool(self._finished(run_name))

    def read(self, run_name: str | None = None) -> DataFrame:
        """Read the rows of one run, or of all runs by default."""
        return self.spark.read.schema(self.schema).parquet(*self._finished(run_name))

    def append(self, df: DataFrame, run_name: str) -> DataFrame:
        """Append ``df`` unless the run is already committed. Returns the run's stored rows."""
        self.add(df, run_name)
        return self.read(run_name)

    def add(self, df: DataFrame, run_name: str, counted: str = "true") -> int:
        """Like ``append``, but return the number of rows written by this call that satisfy ``counted``."""
        if not re.fullmatch(r"[A-Za-z0-9][\w-]*", run_name):
            raise ValueError(
                f"a run's name may hold only letters, digits, underscores and hyphens, unlike {run_name!r}"
            )
        if self.has(run_name):
            return 0
        observation = Observation()
        observed_df = self._conform(df).observe(
            observation, F.expr(f"count_if({counted}) as rows")
        )
        observed_df.write.parquet(f"{self.path}/{run_name}/{uuid.uuid4().hex}")
        return observation.get["rows"]

    def run_count(self) -> int:
        """Return the number of committed runs."""
        return len(self._finished(None))

    def _finished(self, run_name: str | None) -> list[str]:
        return files.glob_parent_folders(
            self.spark,
            f"{self.path}/{'*' if run_name is None else run_name}/*/_SUCCESS",
        )


@dataclass(frozen=True)
class MergeOnReadTable:
    """A table for updates whose ``keys`` span all partitions, where partition overwrite would rewrite everything.

    After the initial load, each update only appends the replaced keys and their new rows to a change log. Reads
    return the latest version of each key. Every ``MAX_AMENDMENTS`` updates, the log is compacted into the base table
    and a new one is started. Compacted logs are never read again; their cleanup is left to a retention policy.
    """

    base: Table
    keys: Sequence[str]

    @property
    def path(self) -> str:
        return self.base.path

    def read(self) -> DataFrame:
        """Read the current rows by merging the base table with the change log."""
        log = self._log()
        if not log.run_count():
            return self.base.read()
        latest_df, updated_keys = self._newest(log)
        return self.base.match(self.base.read(), updated_keys, "anti").unionByName(
            latest_df
        )

    def replace(self, df: DataFrame, scope: DataFrame | None = None) -> int:
        """Like ``Table.replace`` on this table's keys, but write only the new rows."""
        self.base.recover()
        if not self.base.exists():
            return self.base.replace(df, self.keys)
        log = self._log()
        version = log.run_count()
        updated_keys = (df if scope is None else scope).select(*self.keys).distinct()
        entries = df.withColumn("is_row", F.lit(True)).unionByName(
            updated_keys, allowMissingColumns=True
        )
        count = log.add(
            entries.withColumn("amendment", F.lit(version)).hint("rebalance"),
            f"{version:06d}",
            "is_row",
        )
        if version + 1 >= MAX_AMENDMENTS:
            self.compact()
        return count

    def compact(self) -> None:
        """Compact the change log into the base table. On failure, the log stays active and it is safe to retry."""
        latest_df, updated_keys = self._newest(self._log())
        self.base.replace(latest_df, self.keys, scope=updated_keys)
        files.make_folder(self.base.spark, self._log(ahead=1).path)

    def _log(self, ahead: int = 0) -> RunLog:
        log_dir = f"{self.base.path}_amendments"
        generation = (
            max(map(int, files.children(self.base.spark, log_dir)), default=0) + ahead
        )
        return RunLog(
            self.base.spark,
            f"{log_dir}/{generation:06d}",
            f"{self.base.ddl}, amendment int, is_row boolean",
        )

    def _newest(self, log: RunLog) -> tuple[DataFrame, DataFrame]:
        """Return the rows from each key's latest update, and all updated keys."""
        entries = log.read()
        latest_versions = (
            entries.filter("is_row is null")
            .groupBy(*self.keys)
            .agg(F.max("amendment").alias("amendment"))
        )
        latest_df = self.base.match(entries.filter("is_row"), latest_versions, "semi")
        return latest_df.drop("amendment", "is_row"), latest_versions.drop("amendment")
