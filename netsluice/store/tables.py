"""Parquet tables with atomic multi-table commits.

A batch of flows must reach the raw table, both rollups and the quarantine exactly once, but plain
Parquet has no transactions. Each change is therefore written to new directories (parts), and a versioned
JSON manifest lists the parts of each table. A change is not visible until its manifest exists.

    <root>/_versions/0000000007.json
    <root>/<table>/write=<id>/day=<yyyyMMdd>/*.parquet
"""

from __future__ import annotations

import math
import time
import uuid
from collections import Counter
from collections.abc import Callable, Container, Iterable, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass
from datetime import datetime, timedelta

from pyspark import inheritable_thread_target
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, StructType

from netsluice.functions.times import (
    MICROSECOND,
    as_utc,
    day_key,
    day_number,
    day_start,
)
from netsluice.schemas import BIGINT, INT, TEXT, columns
from netsluice.session import configure
from netsluice.sources.files import Folder
from netsluice.store.layout import repartition_by_day
from netsluice.store.versions import (
    FINISHED_DAYS,
    Change,
    Receipt,
    Snapshot,
    Versions,
    part_day,
)

_GLOB_CHARACTERS = "*?[]{}"
_MAX_CONCURRENT_WRITES = 8

# Parquet v2 pages delta-encode sorted timestamps and offsets, which saves about a third of the space.
_WRITE_OPTIONS = {"compression": "zstd", "parquet.writer.version": "v2"}


@dataclass(frozen=True, eq=False)
class Table:
    """The definition of a stored table.

    `day_of` names the timestamp column used to partition the table by UTC day; reads then include a
    `day` column. `merge` is set for rollups, whose rows are partial aggregates: it merges any number of
    them into one row per key. `open_days_of` partitions a small table more coarsely: the current day
    and each later day get their own partitions, and all completed days share one.
    """

    name: str
    schema: StructType
    day_of: str | None = None
    order_by: tuple[str, ...] = ()
    merge: Callable[[DataFrame], DataFrame] | None = None
    open_days_of: str | None = None


def rollup_table(
    name: str,
    keys: StructType,
    sums: Sequence[str] = (),
    minima: StructType = columns(),
    maxima: StructType = columns(),
    day_of: str | None = None,
) -> Table:
    """Define a rollup whose partial aggregates are merged with sum (over BIGINT columns), min and max."""
    agg_funcs = (
        dict.fromkeys(sums, F.sum)
        | dict.fromkeys(minima.names, F.min)
        | dict.fromkeys(maxima.names, F.max)
    )

    def merge(partials: DataFrame) -> DataFrame:
        return partials.groupBy(*keys.names).agg(
            *(agg_func(column).alias(column) for column, agg_func in agg_funcs.items())
        )

    schema = columns(keys, columns(**dict.fromkeys(sums, BIGINT)), minima, maxima)
    return Table(name, schema, day_of, order_by=tuple(keys.names[:1]), merge=merge)


def distinct_days(df: DataFrame, time_column: str) -> set[int]:
    """Return the distinct days in `time_column`. With one row per calendar day, the result is safe to collect."""
    return {day for (day,) in df.select(day_key(time_column)).distinct().collect()}


class Store:
    """A directory of tables. Supports concurrent jobs on storage with atomic rename.

    `now` overrides the clock that writes use to determine which days are complete.
    """

    def __init__(self, spark: SparkSession, root: str, now: datetime | None = None):
        if any(character in root for character in _GLOB_CHARACTERS):
            raise ValueError(
                f"Spark would read {root} as a pattern; a store's path cannot hold {_GLOB_CHARACTERS}"
            )
        self.spark = configure(spark)
        self._folder = Folder(spark, root)
        self.root = self._folder.path
        self._versions = Versions(self._folder)
        self._now = now
        # Parts written by this instance and still on disk, mapped to the time they were first seen retired.
        self._own_parts: dict[str, float] = {}

    def snapshot(self) -> Snapshot:
        """Return the latest snapshot."""
        return self._versions.latest()

    def create(self, *tables: Table) -> Store:
        """Create any of `tables` that do not exist. Existing tables keep their rows."""
        if any(table.name not in self.snapshot().tables for table in tables):
            self._versions.publish(Change({table.name: [] for table in tables}))
        return self

    def add_column(self, table: Table, name: str, data_type: DataType) -> None:
        """Add a column to a table without rewriting data. It reads as null in rows written without it."""
        self.snapshot().parts(table)
        existing_types = {
            field.name.lower(): field.dataType for field in self._schema(table)
        }
        if (
            name.lower() in ("day", "write")
            or existing_types.get(name.lower(), data_type) != data_type
        ):
            raise ValueError(f"{table.name} already has another column named {name}")
        if name.lower() not in existing_types:
            self._versions.publish(
                Change({}, columns={table.name: {name: data_type.simpleString()}})
            )

    def scan(
        self, table: Table, start: datetime | None = None, end: datetime | None = None
    ) -> DataFrame:
        """Read a table at the current snapshot; later commits do not affect the returned DataFrame.

        For a day-partitioned table, `start` (inclusive) and `end` (exclusive) select a time range, and
        partitions outside it are pruned before file listing.
        """
        parts = self.snapshot().parts(table)
        in_range = F.lit(True)
        if start is not None:
            parts = [part for part in parts if part_day(part) >= day_number(start)]
            in_range &= F.col(table.day_of) >= as_utc(start)
        if end is not None:
            parts = [
                part
                for part in parts
                if part_day(part) <= day_number(end - MICROSECOND)
            ]
            in_range &= F.col(table.day_of) < as_utc(end)
        return self.read_parts(table, parts).filter(in_range)

    def merged(self, rollup: Table) -> DataFrame:
        """Read a rollup and merge its partial aggregates into one row per key."""
        return rollup.merge(self.scan(rollup))

    def read_parts(self, table: Table, parts: Sequence[str]) -> DataFrame:
        """Read the given parts of a table."""
        output_schema = (
            columns(self._schema(table), day=INT)
            if table.day_of
            else self._schema(table)
        )
        if not parts:
            return self.spark.createDataFrame([], output_schema).limit(0)
        read_options = (
            {"basePath": f"{self.root}/{table.name}"}
            if table.day_of
            else {"recursiveFileLookup": True}
        )
        reader = self.spark.read.schema(columns(output_schema, write=TEXT)).options(
            **read_options
        )
        return reader.parquet(*(f"{self.root}/{part}" for part in parts)).select(
            *output_schema.names
        )

    def parts_holding(
        self, table: Table, parts: Sequence[str], condition: Column
    ) -> list[str]:
        """Return the subset of `parts` containing a row that satisfies `condition`."""
        return self._parts_left(table, parts, lambda df: df.filter(condition))

    def parts_matching(
        self, table: Table, parts: Sequence[str], keys: DataFrame
    ) -> list[str]:
        """Return the subset of `parts` containing a match in `keys`, using all its columns as the join key."""
        return self._parts_left(
            table, parts, lambda df: df.join(keys, keys.columns, "left_semi")
        )

    def _parts_left(
        self,
        table: Table,
        parts: Sequence[str],
        filter_rows: Callable[[DataFrame], DataFrame],
    ) -> list[str]:
        if not parts:
            return []
        part_path = F.regexp_extract(
            "_metadata.file_path", rf"({table.name}/write=\w+(?:/day=\d+)?)/[^/]+$", 1
        )
        matching_parts = (
            filter_rows(self.read_parts(table, parts).withColumn("_part", part_path))
            .select("_part")
            .distinct()
        )
        return sorted(name for (name,) in matching_parts.collect())

    def part_bytes(self, part: str) -> int:
        """Return the total size of a part in bytes."""
        return self._folder.size(part)

    def file_sizes(self, part: str) -> list[int]:
        """Return the size in bytes of each data file in a part."""
        return self._folder.data_file_sizes(part)

    def commit(
        self,
        appends: Mapping[Table, DataFrame | list[DataFrame]],
        retire: Iterable[str] = (),
        receipt: Receipt | None = None,
        marks: Mapping[str, int] | None = None,
        arranged: Container[Table] = (),
    ) -> bool:
        """Atomically append rows to tables, retire parts and advance high-water marks.

        Each DataFrame is written to its own parts. Tables in `arranged` are written without
        repartitioning. If `receipt` is already committed, this is a no-op and returns False. Parts
        appended concurrently by other jobs are preserved.
        """
        if self.snapshot().holds(receipt):
            return False

        def write_parts(table: Table, df: DataFrame) -> list[str]:
            needs_repartition = table.day_of and table not in arranged
            return self._write(
                table, repartition_by_day(df, table.day_of) if needs_repartition else df
            )

        with ThreadPoolExecutor(_MAX_CONCURRENT_WRITES) as pool:
            futures_by_table = {
                table.name: [
                    pool.submit(
                        inheritable_thread_target(self.spark)(write_parts), table, df
                    )
                    for df in (dfs if isinstance(dfs, list) else [dfs])
                ]
                for table, dfs in appends.items()
            }
        added_parts = {
            name: [part for future in futures for part in future.result()]
            for name, futures in futures_by_table.items()
        }
        change = Change(added_parts, frozenset(retire), receipt, marks or {})
        try:
            return self._versions.publish(change)
        finally:
            self._own_parts.update(
                {part: math.inf for parts in added_parts.values() for part in parts}
            )

    def discard_own_retired(self, grace: timedelta = timedelta(0)) -> None:
        """Delete parts and versions written by this instance that are no longer in use.

        A part can be deleted `grace` after the first call that sees it retired; `grace` must exceed the longest read.
        """
        retired_at_by_part = dict(self._own_parts)
        now = time.time()
        cutoff = now - grace.total_seconds()
        parts_per_write = Counter(
            part.partition("/day=")[0] for part in retired_at_by_part
        )
        for part in set(retired_at_by_part).difference(
            *self.snapshot().tables.values()
        ):
            self._own_parts[part] = min(retired_at_by_part[part], now)
            if self._own_parts[part] <= cutoff:
                write_dir = part.partition("/day=")[0]
                parts_per_write[write_dir] -= 1
                self._folder.remove(part if parts_per_write[write_dir] else write_dir)
                del self._own_parts[part]
        self._versions.discard_own(cutoff)

    def reclaimable(self, grace: timedelta = timedelta(days=1)) -> list[str]:
        """List paths not needed by any version in the `grace` period: retired parts, failed writes and old versions.

        The library never deletes data written by another run; pass this list to your storage tooling.
        `grace` must exceed the longest read or write.
        """
        cutoff = time.time() - grace.total_seconds()
        referenced_parts, unused_paths = self._versions.split_at(cutoff)
        for name in self.snapshot().tables:
            for write_dir in (
                f"{name}/{entry}"
                for entry in self._folder.names(name)
                if entry.startswith("write=")
            ):
                if self._folder.modified_at(write_dir) <= cutoff:
                    parts = self._day_parts(write_dir) or [write_dir]
                    unused_paths += (
                        [write_dir]
                        if referenced_parts.isdisjoint(parts)
                        else sorted(set(parts) - referenced_parts)
                    )
        return [f"{self.root}/{path}" for path in unused_paths]

    def _schema(self, table: Table) -> StructType:
        added_columns = self._versions.last_seen.columns.get(table.name, {})
        return columns(
            table.schema,
            **{
                name: DataType.fromDDL(type_ddl)
                for name, type_ddl in added_columns.items()
            },
        )

    def _write(self, table: Table, df: DataFrame) -> list[str]:
        write_dir = f"{table.name}/write={uuid.uuid4().hex}"
        schema = self._schema(table)
        df = df.select(
            *(
                name
                for name in schema.names
                if name in (*table.schema.names, *df.columns)
            )
        ).to(schema)
        if table.day_of:
            df = df.withColumn("day", day_key(table.day_of))
        elif table.open_days_of:
            is_open = F.col(table.open_days_of) >= day_start(self._now)
            df = df.withColumn(
                "day",
                F.when(is_open, day_key(table.open_days_of)).otherwise(FINISHED_DAYS),
            )
        partition_columns = ["day"] if table.day_of or table.open_days_of else []
        if table.order_by:
            df = df.sortWithinPartitions(*partition_columns, *table.order_by)
        df.write.options(**_WRITE_OPTIONS).parquet(
            f"{self.root}/{write_dir}", partitionBy=partition_columns
        )
        parts = self._day_parts(write_dir) if partition_columns else [write_dir]
        if not parts:
            self._folder.remove(write_dir)
        return parts

    def _day_parts(self, write_dir: str) -> list[str]:
        return [
            f"{write_dir}/{name}"
            for name in self._folder.names(write_dir)
            if name.startswith("day=")
        ]
