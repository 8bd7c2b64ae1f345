"""A merge-on-read Parquet table with one current row per key.

Each upsert writes only the changed rows to a new ``changes/version=<n>`` directory, which becomes
visible once Spark writes its success marker. A failed write therefore leaves the previous version
readable, and write size is proportional to the change. Concurrent writers are not supported.

Older rows are stored in snapshots, with one directory per key partition (``part``). Reads and
compactions scan only the partitions they need.
"""

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, lit
from pyspark.sql.types import StructType

from starsift.operators.columns import conform_to_schema, union_by_name
from starsift.operators.joins import lookup_join
from starsift.operators.windows import first_per_group
from starsift.sinks.reports import read_report, write_report
from starsift.sources.tables import from_rows
from starsift.storage import filesystem
from starsift.storage.scratch import Scratch

_VERSION, _PART, _COPY = "version", "part", "copy"


class KeyedTable:
    """A versioned table at ``path``. Version 0 is empty unless :meth:`initialize` populates it.

    ``part`` derives an integer partition ID of bounded cardinality from the key. Every
    ``compact_after`` commits, the changed partitions are compacted. Each partition alternates
    between two directories, so a snapshot is not overwritten until the second compaction after
    it, and readers must finish before then. Change directories are retained as table history.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType | str,
        key: Sequence[str],
        part: Column | None = None,
        compact_after: int = 32,
    ):
        self.spark = spark
        self.path = path
        self.schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
        self.key = list(key)
        self.part = part
        self.compact_after = compact_after

    def version(self) -> int:
        """Return the latest committed version."""
        version = self._snapshot()[0] or 0
        while filesystem.is_complete(self.spark, self._change_folder(version + 1)):
            version += 1
        return version

    def initialize(self, df: DataFrame) -> None:
        """Write the initial snapshot, one row per key, unless a snapshot or commit exists."""
        if self._snapshot()[0] is None and self.version() == 0:
            snapshot_dir = self._folder("snapshots", f"{_COPY}=0")
            writer = self._with_part(df).write.option(
                "partitionOverwriteMode", "static"
            )
            writer.parquet(snapshot_dir, mode="overwrite", partitionBy=_PART)
            names = [
                entry.name for entry in filesystem.list_folder(self.spark, snapshot_dir)
            ]
            self._note_snapshot(0, {int(name.partition("=")[2]): 0 for name in names})

    def commit(self, df: DataFrame) -> None:
        """Upsert ``df`` as the next version. It must have one row per key."""
        version = self.version() + 1
        writer = self._with_part(df).write.options(**filesystem.MARK_SUCCESS)
        writer.parquet(self._change_folder(version), mode="overwrite")
        if version - (self._snapshot()[0] or 0) >= self.compact_after:
            self._compact(version)

    def changes(self, version: int) -> DataFrame:
        """Return the rows committed in ``version``."""
        return self._changes([version]).drop(_VERSION, _PART)

    def parts_of(self, df: DataFrame) -> list[int]:
        """Return the partition IDs for ``df``. Triggers a Spark job if the table is partitioned."""
        if self.part is None:
            return [0]
        return [part for (part,) in df.select(self.part).distinct().collect()]

    def read(self, parts: Sequence[int] | None = None) -> DataFrame:
        """Read the current rows, optionally limited to the given partitions.

        Only change rows are ranked, and only partitions with changes are anti-joined against them.
        """
        if parts is None:
            changed_parts = self.parts_of(self._recent_changes())
            unchanged_parts = sorted(self._snapshot()[1].keys() - set(changed_parts))
            return (
                self._snapshot_rows(unchanged_parts)
                .drop(_VERSION)
                .unionByName(self.read(changed_parts))
            )
        snapshot, changes = self._layers(parts)
        unchanged = lookup_join(
            snapshot, changes.select(*self.key), self.key, "left_anti"
        )
        return unchanged.drop(_VERSION).unionByName(self._newest(changes))

    def read_matching(
        self,
        keys_df: DataFrame,
        condition: Column | str = "true",
        parts: Sequence[int] | None = None,
    ) -> DataFrame:
        """Read the current rows matching ``keys_df``, which has a subset of the key columns.

        ``condition`` is pushed down to the scans, so if it holds for an earlier version of a row,
        it must also hold for the current version.
        """
        stored = union_by_name(self._layers(parts)).filter(condition)
        return self._newest(
            lookup_join(stored, keys_df.distinct(), keys_df.columns, "left_semi")
        )

    def _compact(self, version: int) -> None:
        active_copies = self._snapshot()[1]
        if parts := self.parts_of(self._recent_changes()):
            active_copies |= {part: 1 - active_copies.get(part, 1) for part in parts}
            is_second_copy = col(_PART).isin(
                [part for part in parts if active_copies[part]]
            )
            df = self._with_part(self.read(parts)).withColumn(
                _COPY, is_second_copy.cast("int")
            )
            writer = df.write.option("partitionOverwriteMode", "dynamic")
            writer.parquet(
                self._folder("snapshots"), mode="overwrite", partitionBy=[_COPY, _PART]
            )
        self._note_snapshot(version, active_copies)

    def _snapshot(self) -> tuple[int | None, dict[int, int]]:
        """Return the latest complete snapshot's version and the active copy of each partition."""
        for index in reversed(range(self._manifest_count())):
            if manifest := read_report(
                self.spark, self._folder("manifests", f"{index}.json")
            ):
                return manifest[_VERSION], {
                    int(part): copy for part, copy in manifest["copies"].items()
                }
        return None, {}

    def _manifest_count(self) -> int:
        return filesystem.count_entries(self.spark, self._folder("manifests"))

    def _note_snapshot(self, version: int, active_copies: dict[int, int]) -> None:
        path = self._folder("manifests", f"{self._manifest_count()}.json")
        write_report(self.spark, path, {_VERSION: version, "copies": active_copies})

    def _layers(self, parts: Sequence[int] | None) -> tuple[DataFrame, DataFrame]:
        """Return the latest snapshot and subsequent changes, each with a version column."""
        changes = self._recent_changes()
        if parts is not None:
            changes = changes.filter(col(_PART).isin(list(parts)))
        return self._snapshot_rows(parts), changes.drop(_PART)

    def _recent_changes(self) -> DataFrame:
        return self._changes(range((self._snapshot()[0] or 0) + 1, self.version() + 1))

    def _snapshot_rows(self, parts: Sequence[int] | None) -> DataFrame:
        snapshot_version, active_copies = self._snapshot()
        paths = [
            self._folder("snapshots", f"{_COPY}={copy}", f"{_PART}={part}")
            for part, copy in active_copies.items()
            if parts is None or part in parts
        ]
        df = self._scan("snapshots", paths, _COPY).drop(_COPY, _PART)
        return df.withColumn(_VERSION, lit(snapshot_version or 0))

    def _newest(self, df: DataFrame) -> DataFrame:
        return first_per_group(df, self.key, [desc(_VERSION)]).drop(_VERSION)

    def _folder(self, *segments: str) -> str:
        return filesystem.join(self.path, *segments)

    def _change_folder(self, version: int) -> str:
        return self._folder("changes", f"{_VERSION}={version:09d}")

    def _changes(self, versions: Iterable[int]) -> DataFrame:
        return self._scan("changes", list(map(self._change_folder, versions)), _VERSION)

    def _scan(self, subdir: str, paths: Sequence[str], partition_col: str) -> DataFrame:
        schema = (
            StructType(list(self.schema))
            .add(_PART, "integer")
            .add(partition_col, "integer")
        )
        if not paths:
            return from_rows(self.spark, [], schema)
        reader = self.spark.read.option("basePath", self._folder(subdir))
        return reader.schema(schema).parquet(*map(filesystem.literal, paths))

    def _with_part(self, df: DataFrame) -> DataFrame:
        part = lit(0) if self.part is None else self.part
        return conform_to_schema(df, self.schema).withColumn(_PART, part.cast("int"))


class TotalsTable(KeyedTable):
    """A keyed table whose non-key columns are running totals."""

    def add(self, increments: DataFrame) -> None:
        """Add ``increments`` as the next version, aggregating and writing only affected keys."""
        sums = [
            F.sum(name).alias(name)
            for name in self.schema.names
            if name not in self.key
        ]
        with Scratch(self.spark) as scratch:
            increments = scratch.store(increments.groupBy(*self.key).agg(*sums))
            stored = union_by_name(self._layers(self.parts_of(increments)))
            current = self._newest(
                lookup_join(stored, increments, self.key, "left_semi")
            )
            self.commit(current.unionByName(increments).groupBy(*self.key).agg(*sums))
