"""Parquet tables with atomic appends and overwrites.

Each write is an ordinary Spark write into one version of a ``VersionedFolder``::

    <table>/folder_version=0000000007/write_kind=append/day=2025-02-28/part-....parquet
    <table>/folder_version=0000000007/_table.json

``_table.json`` lists the table's data folders and committed loads. This lets the table skip replayed micro-batches,
overwrite only the affected day partitions, and prune partitions on read. The write kind tells streaming readers
whether the rows are new (``append``), modified (``rewrite``), or unchanged rows in new files (any other kind).

An append can run concurrently with a rewrite, e.g. a loader alongside the retention job. If two concurrent writes have
the same kind or replace the same folder, the second to commit fails.
"""

import hashlib
from collections import Counter
from collections.abc import Callable, Collection
from contextlib import suppress
from datetime import date
from itertools import pairwise
from typing import Literal, NamedTuple, Self

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    count,
    inline,
    lit,
    raise_error,
    substring_index,
    to_date,
    when,
)
from pyspark.sql.types import ArrayType, StructType

from tickvault.execution import get_shuffle_partitions
from tickvault.sources.versions import (
    VERSION_GLOB,
    ConcurrentWriteError,
    AtomicJsonValue,
    VersionedFolder,
    get_qualified_path,
    parse_partition_value,
    format_version_folder,
)

# Whether a new stream includes the existing rows or reads only later appends.
StartingPosition = Literal["earliest", "latest"]

_STATE_FILE = "_table.json"
_UNDATED_PARTITION_DATE = date(1970, 1, 1)

# With fewer shuffle partitions, large days would often hash to the same partition.
_MIN_WRITE_PARTITIONS = 64

# Tiered compaction: once a day has this many folders in one tier, they are merged into one folder in the next tier.
# This keeps the folder list short regardless of the batch count, and rewrites each row at most once per tier.
_FOLDERS_TO_GATHER = 16
_COMPACTION_TIERS = ("append", *(f"gather{tier}" for tier in range(1, 7)))


class LoadId(NamedTuple):
    """Idempotency key for a write. ``number`` must be strictly increasing for each writer."""

    writer: str
    number: int = 0


class TableLayout(NamedTuple):
    """Partitioning, sort order and serial column of a table.

    ``day_of`` is the timestamp column whose UTC date determines a row's partition. ``sort`` orders the rows within each
    file so that Parquet statistics can skip row groups. The table tracks the high-water mark of its ``serial``
    column, from which writers continue numbering.
    """

    day_of: str | None = None
    sort: Collection[str] = ()
    serial: str | None = None


DEFAULT_LAYOUT = TableLayout()


class SchemaMismatchError(ValueError):
    """A load's columns or types do not match the table schema."""


class RowCountError(RuntimeError):
    """A job's output row counts do not reconcile with its input."""


class StaleStreamError(RuntimeError):
    """Rows that a stream may already have emitted were rewritten."""


class _TableState(NamedTuple):
    """Table metadata stored in ``_table.json``."""

    layout: TableLayout
    schema: dict | None
    folders: list[str]
    loads: dict[str, int]
    last_version_by_kind: dict[str, str]
    last_serial: int | str | None


class Table:
    """A snapshot of a table as of when it was opened or last written through this instance.

    ``layout`` applies only to a new table; an existing table keeps its stored layout.
    """

    def __init__(
        self, spark: SparkSession, location: str, layout: TableLayout = DEFAULT_LAYOUT
    ):
        self.spark = spark
        self.location = location.rstrip("/")
        self._state = _TableState(
            layout,
            schema=None,
            folders=[],
            loads={},
            last_version_by_kind={},
            last_serial=None,
        )
        self._open()

    @property
    def exists(self) -> bool:
        return self._state.schema is not None

    @property
    def is_empty(self) -> bool:
        return not self._state.folders

    @property
    def layout(self) -> TableLayout:
        return TableLayout(*self._state.layout)

    @property
    def schema(self) -> StructType:
        if not self.exists:
            raise FileNotFoundError(f"there is no table at {self.location}")
        return StructType.fromJson(self._state.schema)

    @property
    def last_serial(self) -> int | str | None:
        return self._state.last_serial

    @property
    def version(self) -> int:
        return self._folder.number

    def last_load(self, writer: str) -> int:
        """Return the writer's latest committed load number, or 0 if there is none."""
        return self._state.loads.get(writer, 0)

    def has(self, load: LoadId | None) -> bool:
        return load is not None and load.number <= self._state.loads.get(
            load.writer, load.number - 1
        )

    def days(self, first: date = date.min, last: date = date.max) -> list[date]:
        """Return the sorted dates of the non-empty partitions from ``first`` to ``last``, inclusive.

        An unpartitioned table is treated as a single partition that matches every range.
        """
        return [
            day
            for day in self.day_versions()
            if first <= day <= last or not self.layout.day_of
        ]

    def day_versions(self) -> dict[date, int]:
        """Map each non-empty day partition to the version that last wrote to it."""
        return dict(
            sorted(
                (_parse_partition_date(folder), _parse_folder_version(folder))
                for folder in self._state.folders
            )
        )

    def days_of(self, df: DataFrame) -> list[date]:
        """Return the distinct partition dates of the rows in ``df``."""
        return [row.day for row in df.select(self._day()).distinct().collect()]

    def read(self, days: Collection[date] | None = None) -> DataFrame:
        """Read the whole table, or only the given day partitions."""
        return self._scan(self._folders(days)).select(self.schema.names)

    def on_days(self, df: DataFrame, days: Collection[date]) -> DataFrame:
        """Filter ``df`` to the rows that belong to the given day partitions."""
        return df.where(self._day().isin(list(days)))

    def stream(
        self,
        checkpoint_location: str,
        starting_position: StartingPosition = "earliest",
        **options: str,
    ) -> DataFrame:
        """Read the table as a stream, for the query checkpointed at ``checkpoint_location``.

        A new stream first emits the existing rows of every write kind, unless it starts at ``latest``, and then all
        later appends. Compaction does not re-emit rows, and removed rows are not retracted. If rows are modified, e.g.
        by a rebuild, the stream fails rather than continue from stale data.
        """
        location_hash = hashlib.sha256(
            get_qualified_path(self.spark, self.location).encode()
        ).hexdigest()[:16]
        initial_folders = {"earliest": self._state.folders, "latest": []}[
            starting_position
        ]
        start_store = AtomicJsonValue(
            self.spark, f"{checkpoint_location}/starts/{location_hash}"
        )
        start = start_store.or_save(
            lambda: {
                "version": format_version_folder(self.version),
                "folders": initial_folders,
            }
        )
        stale_message = f"{self.location} was rewritten after the stream at {checkpoint_location} began; start a new one"
        if self._state.last_version_by_kind.get("rewrite", "") > start["version"]:
            raise StaleStreamError(stale_message)

        depth = 3 if self.layout.day_of else 2
        folder = substring_index(
            substring_index("_metadata.file_path", "/", -depth - 1), "/", depth
        )
        should_emit = (
            when(
                substring_index(folder, "/", 1) <= start["version"],
                folder.isin(start["folders"]),
            )
            .when(folder.contains("=rewrite"), raise_error(stale_message))
            .otherwise(folder.contains("=append"))
        )
        reader = self.spark.readStream.schema(self.schema).options(
            recursiveFileLookup="true", **options
        )
        return reader.parquet(f"{self.location}/{VERSION_GLOB}").where(should_emit)

    def expose(self, view_name: str) -> None:
        """Register the current snapshot as a temp view. Filters on its ``day`` column prune partitions."""
        self._scan(self._state.folders).createOrReplaceTempView(view_name)

    def create(self, schema: StructType | str) -> Self:
        """Create an empty table if it does not exist."""
        if not self.exists:
            schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
            self._publish(
                self._folder.new_staging(),
                self._state._replace(schema=schema.toNullable().jsonValue()),
            )
        return self

    def conform(self, df: DataFrame) -> DataFrame:
        """Project ``df`` onto the table's columns, filling missing columns with null."""
        missing_columns = {
            f.name: lit(None).cast(f.dataType)
            for f in self.schema
            if f.name not in df.columns
        }
        return df.withColumns(missing_columns).select(self.schema.names)

    def append(
        self,
        df: DataFrame,
        load: LoadId | None = None,
        combine: Callable[[DataFrame], DataFrame] | None = None,
    ) -> int:
        """Append ``df`` unchanged and return the number of rows written.

        Small appends are periodically compacted into one folder. Pass ``combine`` to merge partial aggregates during
        compaction.
        """
        row_count = self._write(
            self._checked(df), "append", set(), [load] if load else []
        )
        self._gather(combine)
        return row_count

    def replace(
        self,
        df: DataFrame,
        days: Collection[date] | None = None,
        load: LoadId | None = None,
        expected_rows: int | None = None,
    ) -> int:
        """Overwrite the given day partitions, or the whole table, with ``df`` and return the number of rows written.

        A full overwrite may change the schema. Nothing is committed if ``expected_rows`` is set and does not match.
        """
        if days is not None:
            df = self._checked(df)
        return self._write(
            df,
            "rewrite",
            set(self._folders(days)),
            [load] if load else [],
            expected_rows,
        )

    def keep_only(
        self,
        df: DataFrame,
        days: Collection[date],
        loads: Collection[LoadId] = (),
        expected_rows: int | None = None,
        arranged: DataFrame | None = None,
    ) -> int:
        """Like ``replace``, but ``df`` must contain only rows already in those partitions. Streams are unaffected.

        Rows in ``arranged`` are also retained. They come directly from the table's files, so they are already
        partitioned by day and are written without a shuffle.
        """
        if arranged is not None:
            arranged = self._checked(arranged)
        return self._write(
            self._checked(df),
            "keep",
            set(self._folders(days)),
            loads,
            expected_rows,
            arranged,
        )

    def record(self, load: LoadId) -> None:
        """Mark a load as committed without changing any data."""
        staging_path = self._folder.new_staging()
        while not self.has(load):
            self._publish(
                staging_path,
                self._state._replace(loads=self._state.loads | dict([load])),
            )

    def compact(self) -> int:
        """Compact the day partitions that span multiple folders and return the number of rows rewritten."""
        days = [
            day
            for day, folder_count in Counter(
                map(_parse_partition_date, self._state.folders)
            ).items()
            if folder_count > 1
        ]
        return self.keep_only(self.read(days), days) if days else 0

    def superseded(self) -> list[str]:
        """List unreferenced folders from earlier versions. They can be deleted once no reader or stream needs them."""
        VersionedFolder(self.spark, self.location).move_pointer()
        active_folders = set(self._state.folders)
        active_versions = {folder.partition("/")[0] for folder in active_folders}
        unreferenced_paths = []
        for version_path in self._folder.find(f"{self.location}/{VERSION_GLOB}"):
            root, _, version_name = version_path.rpartition("/")
            if version_name in active_versions:
                partition_paths = self._folder.find(f"{version_path}/*/day=*")
                unreferenced_paths += [
                    path
                    for path in partition_paths
                    if path.removeprefix(f"{root}/") not in active_folders
                ]
            elif int(parse_partition_value(version_name)) < self._folder.number:
                unreferenced_paths.append(version_path)
        return unreferenced_paths

    def _open(self) -> None:
        self._folder = VersionedFolder(self.spark, self.location)
        if self._folder.number:
            self._state = _TableState(
                **self._folder.read_json(f"{self._folder.current}/{_STATE_FILE}")
            )

    def _day(self) -> Column:
        return coalesce(
            to_date(self.layout.day_of or lit(None)), lit(_UNDATED_PARTITION_DATE)
        ).alias("day")

    def _folders(self, days: Collection[date] | None) -> list[str]:
        if days is None:
            return self._state.folders
        requested_days = set(days)
        return [
            folder
            for folder in self._state.folders
            if _parse_partition_date(folder) in requested_days
        ]

    def _scan(self, folders: Collection[str]) -> DataFrame:
        schema = self.schema
        if self.layout.day_of and "day" not in schema.names:
            schema.add("day", "date")
        if not folders:
            return (
                self.spark.range(0)
                .select(inline(array().cast(ArrayType(schema))))
                .limit(0)
            )
        options = {"basePath": self.location} if self.layout.day_of else {}
        reader = self.spark.read.schema(schema).options(**options)
        return reader.parquet(
            *(f"{self.location}/{folder}" for folder in folders)
        ).select(schema.names)

    def _gather(self, combine: Callable[[DataFrame], DataFrame] | None) -> None:
        for tier, next_tier in pairwise(_COMPACTION_TIERS):
            tier_folders = [
                folder
                for folder in self._state.folders
                if parse_partition_value(folder.split("/")[1]) == tier
            ]
            folders_per_day = Counter(map(_parse_partition_date, tier_folders))
            if to_compact := {
                folder
                for folder in tier_folders
                if folders_per_day[_parse_partition_date(folder)] >= _FOLDERS_TO_GATHER
            }:
                df = self._scan(to_compact).select(self.schema.names)
                # A conflict means another job has already rewritten these folders, so compaction can be skipped.
                with suppress(ConcurrentWriteError):
                    self._write(
                        self._checked(combine(df)) if combine else df,
                        next_tier,
                        to_compact,
                        [],
                    )

    def _checked(self, df: DataFrame) -> DataFrame:
        """Validate that ``df`` has exactly the table's columns and types, and return it in table column order."""
        if not self.exists:
            return df
        if mismatched_fields := set(df.dtypes) ^ {
            (field.name, field.dataType.simpleString()) for field in self.schema
        }:
            raise SchemaMismatchError(
                f"the load does not match {self.location} in {sorted(mismatched_fields)}"
            )
        return df.select(self.schema.names)

    def _write(
        self,
        df: DataFrame,
        kind: str,
        replaced_folders: set[str],
        loads: Collection[LoadId],
        expected_rows: int | None = None,
        arranged: DataFrame | None = None,
    ) -> int:
        if any(map(self.has, loads)):
            return 0
        staging_path = self._folder.new_staging()
        base_state = self._state
        row_count, max_serial, folders = self._write_files(
            df, staging_path, f"write_kind={kind}", arranged
        )
        if expected_rows not in (None, row_count):
            raise RowCountError(
                f"wrote {row_count} rows for {self.location} instead of {expected_rows}"
            )

        advances_serial = (
            _max_serial(base_state.last_serial, max_serial) != base_state.last_serial
        )
        while True:
            state, version = self._state, format_version_folder(self._folder.number + 1)
            has_kind_conflict = state.last_version_by_kind.get(
                kind
            ) != base_state.last_version_by_kind.get(kind)
            has_serial_conflict = (
                advances_serial and state.last_serial != base_state.last_serial
            )
            if (
                has_kind_conflict
                or has_serial_conflict
                or not replaced_folders <= set(state.folders)
            ):
                raise ConcurrentWriteError(
                    f"another job has written to {self.location}"
                )
            state = state._replace(
                schema=(
                    state.schema
                    if kind != "rewrite" and self.exists
                    else df.schema.toNullable().jsonValue()
                ),
                folders=sorted(set(state.folders) - replaced_folders)
                + [f"{version}/{folder}" for folder in folders],
                loads=state.loads | dict(loads),
                last_version_by_kind=state.last_version_by_kind | {kind: version},
                last_serial=_max_serial(state.last_serial, max_serial),
            )
            if self._publish(staging_path, state):
                return row_count

    def _write_files(
        self, df: DataFrame, staging_path: str, folder: str, arranged: DataFrame | None
    ) -> tuple[int, int | str | None, list[str]]:
        """Write the data files and return the row count, maximum serial and output folders."""
        partition_columns = ["day"] if self.layout.day_of else []
        if partition_columns:
            # Rebalancing produces few files per day while still splitting days that are too large for one task.
            num_partitions = max(
                get_shuffle_partitions(self.spark), _MIN_WRITE_PARTITIONS
            )
            df = df.withColumn("day", self._day()).hint(
                "rebalance", num_partitions, "day"
            )
        if arranged is not None:
            df = df.union(
                arranged.withColumn("day", self._day())
                if partition_columns
                else arranged
            )
        if sort_columns := [*partition_columns, *self.layout.sort]:
            df = df.sortWithinPartitions(sort_columns)
        write_metrics = Observation()
        max_serial = F.max(self.layout.serial or lit(None).cast("int"))
        df = df.observe(
            write_metrics, count("*").alias("rows"), max_serial.alias("serial")
        )
        df.write.partitionBy(partition_columns).parquet(f"{staging_path}/{folder}")

        day_folders = [
            f"{folder}/day={parse_partition_value(path)}"
            for path in self._folder.find(f"{staging_path}/{folder}/day=*")
        ]
        row_count = write_metrics.get["rows"]
        return (
            row_count,
            write_metrics.get["serial"],
            day_folders or ([folder] if row_count else []),
        )

    def _publish(self, staging_path: str, state: _TableState) -> bool:
        """Try to commit ``state``. If another job committed first, reload the table state and return False."""
        self._folder.write_json(f"{staging_path}/{_STATE_FILE}", state._asdict())
        if self._folder.publish(staging_path):
            self._state = state
            return True
        self._open()
        return False


def overwrite_table(
    df: DataFrame, location: str, layout: TableLayout = DEFAULT_LAYOUT
) -> DataFrame:
    """Overwrite the whole table with ``df`` and return the data read back from storage."""
    table = Table(df.sparkSession, location, layout)
    table.replace(df)
    return table.read()


def get_companion_location(location: str, suffix: str) -> str:
    """Return the location of a companion table, such as the quarantine table."""
    return f"{location.rstrip('/')}_{suffix}"


def _parse_partition_date(folder: str) -> date:
    return (
        date.fromisoformat(parse_partition_value(folder))
        if "/day=" in folder
        else _UNDATED_PARTITION_DATE
    )


def _parse_folder_version(folder: str) -> int:
    return int(parse_partition_value(folder.partition("/")[0]))


def _max_serial(*serials: int | str | None) -> int | str | None:
    return max((serial for serial in serials if serial is not None), default=None)
