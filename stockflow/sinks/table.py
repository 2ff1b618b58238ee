"""Parquet tables with atomic commits, for clusters without a transactional table format."""

import json
import uuid
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit, struct, when
from pyspark.sql.types import StructType

from stockflow import filesystem
from stockflow.operators.columns import conform_to_schema, with_columns_computed_once
from stockflow.operators.latest import latest_per_key
from stockflow.sources.tables import distinct_dates, empty
from stockflow.workspace import cached

# A table is compacted once a read has to combine more versions than this.
MAX_VERSIONS = 16

# Takes the existing and incoming rows for a key, as structs, and returns the row to store.
MergeRule = Callable[[Column, Column], Column]

_MANIFEST = "_manifest.json"


class VersionedTable:
    """A merge-on-read table stored as incremental version folders. Supports a single writer.

    Each write goes to a new folder and is committed by writing its manifest, so an interrupted
    write leaves the previous snapshot readable and only changed rows need to be written.
    A commit's ``label`` lets a retried job determine its progress. ``date_key`` is the date
    column to partition by, and must be one of the keys.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str | StructType,
        keys: Sequence[str] = (),
        date_key: str | None = None,
    ):
        if date_key and date_key not in keys:
            raise ValueError(
                f"the partition column {date_key!r} must be one of the keys"
            )
        self.spark = spark
        self.path = path
        self.schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
        self.keys = list(keys)
        self.date_key = date_key
        self._own_versions: dict[str, filesystem.ManagedFolder] = {}

    @classmethod
    def open(cls, spark: SparkSession, path: str) -> "VersionedTable":
        """Open the existing table at ``path`` from its latest manifest."""
        manifest = _read_latest_manifest(spark, path)
        if not manifest:
            raise FileNotFoundError(f"no table has been written at {path}")
        schema = StructType.fromJson(manifest["schema"])
        return cls(spark, path, schema, manifest["keys"], manifest["date_key"])

    def exists(self) -> bool:
        """Return whether the table has at least one commit."""
        return bool(self._live_versions())

    def label(self) -> str | None:
        """Return the label of the latest commit."""
        return _read_latest_manifest(self.spark, self.path).get("label")

    def read(self) -> DataFrame:
        """Read the current snapshot of the table."""
        return self._present(self._combine(self._live_versions()))

    def look_up(self, lookup_df: DataFrame) -> DataFrame:
        """Return the rows matching ``lookup_df``, whose columns must be a subset of the keys.

        Prunes date partitions and drops unmatched rows before deduplicating across versions.
        """
        versions = self._live_versions()
        df = self._on_dates_of(lookup_df, self._scan(versions))
        df = df.join(lookup_df, lookup_df.columns, "left_semi")
        if len(versions) > 1:
            df = latest_per_key(df, self.keys, "version")
        return self._present(df)

    def obsolete_folders(self) -> list[str]:
        """List the old, unreferenced version folders that a retention policy can remove."""
        live = self._live_versions()
        older = (
            name
            for name in _list_versions(self.spark, self.path)
            if live and name < live[-1]
        )
        return [self._folder(name) for name in older if name not in live]

    def truncate(self, label: str | None = None) -> None:
        """Remove all rows from the table."""
        self._commit(None, [], label)
        self._remove_own_versions(keep=self._live_versions())

    def replace(self, df: DataFrame) -> None:
        """Overwrite the table with ``df``."""
        self._commit(conform_to_schema(df, self.schema), [])

    def append(self, df: DataFrame) -> None:
        """Append rows to a table without keys. Only small appends are rewritten by compaction."""
        if self.keys:
            raise ValueError("a table with keys takes upserts, not appends")
        self._add(conform_to_schema(df, self.schema))

    def upsert(
        self, df: DataFrame, label: str | None = None, deletes: DataFrame | None = None
    ) -> None:
        """Atomically upsert ``df`` (one row per key) and delete the keys in ``deletes``."""
        if not self.keys:
            raise ValueError("an upsert needs a table with keys")
        changes = conform_to_schema(df, self.schema)
        if deletes is not None:
            tombstones = deletes.select(*self.keys, lit(True).alias("_deleted"))
            changes = changes.unionByName(tombstones, allowMissingColumns=True)
        self._add(changes, label)

    def merge(self, df: DataFrame, rule: MergeRule) -> None:
        """Merge ``df`` (one row per key), inserting new keys and resolving conflicts with ``rule``.

        Only new or changed rows are written.
        """
        versions = self._live_versions()
        if not versions:
            self.upsert(df)
            return
        row_struct = struct(*self.schema.names)
        stored, new = col("_stored"), col("_new")
        with cached(df):
            if len(versions) == 1:
                current = self._on_dates_of(df, self.read())
            else:
                current = self.look_up(df.select(*self.keys))
            joined = df.select(*self.keys, row_struct.alias("_new")).join(
                current.select(*self.keys, row_struct.alias("_stored")),
                self.keys,
                "left",
            )
            merged_row = when(stored.isNull(), new).otherwise(rule(stored, new))
            merged = with_columns_computed_once(joined, _kept=merged_row)
            self.upsert(
                merged.filter(~col("_kept").eqNullSafe(stored)).select("_kept.*")
            )

    def _add(self, changes: DataFrame, label: str | None = None) -> None:
        versions = self._commit(changes, self._live_versions(), label)
        if len(versions) > MAX_VERSIONS:
            self._compact(versions, label)

    def _compact(self, versions: list[str], label: str | None) -> None:
        """Compact the newest versions, skipping older ones larger than all later ones combined.

        This keeps a stream from rewriting a large history because of a few small batches.
        """
        sizes = [
            filesystem.size_in_bytes(self.spark, self._folder(name))
            for name in versions
        ]
        start = 0
        while start < len(versions) - 2 and sizes[start] > sum(sizes[start + 1 :]):
            start += 1
        df = self._combine(versions[start:]).drop("version")
        self._commit(
            df if self.date_key else df.hint("rebalance"), versions[:start], label
        )

    def _commit(
        self, df: DataFrame | None, base_versions: list[str], label: str | None = None
    ) -> list[str]:
        """Commit ``df`` as a new version and return the resulting live versions."""
        previous = self._live_versions()
        all_versions = _list_versions(self.spark, self.path)
        sequence_number = (
            int(all_versions[-1].partition("-")[0]) + 1 if all_versions else 0
        )
        version = f"{sequence_number:010d}-{uuid.uuid4().hex[:12]}"
        folder = self._folder(version)
        self._own_versions[version] = filesystem.ManagedFolder(self.spark, folder)
        if df is not None:
            # Rebalance by date so that each task doesn't write a file to every partition.
            df = df.hint("rebalance", self.date_key) if self.date_key else df
            df.write.parquet(folder, mode="append", partitionBy=self.date_key)
        manifest = {
            "versions": [*base_versions, version],
            "label": label,
            "keys": self.keys,
            "date_key": self.date_key,
            "schema": self.schema.jsonValue(),
        }
        filesystem.create_text_file(
            self.spark, f"{folder}/{_MANIFEST}", json.dumps(manifest)
        )
        if base_versions != previous:
            # Keep the previous snapshot on disk for in-flight readers.
            self._remove_own_versions(keep=[*previous, version])
        return manifest["versions"]

    def _remove_own_versions(self, keep: Sequence[str]) -> None:
        for version in self._own_versions.keys() - set(keep):
            self._own_versions.pop(version).remove()

    def _live_versions(self) -> list[str]:
        return _read_latest_manifest(self.spark, self.path).get("versions", [])

    def _folder(self, version: str) -> str:
        return f"{self.path}/version={version}"

    def _scan(self, versions: Sequence[str]) -> DataFrame:
        schema = (
            StructType(list(self.schema))
            .add("_deleted", "boolean")
            .add("version", "string")
        )
        if not versions:
            return empty(self.spark, schema)
        reader = self.spark.read.schema(schema).option("basePath", self.path)
        return reader.parquet(*map(self._folder, versions))

    def _combine(self, versions: Sequence[str]) -> DataFrame:
        """Return the latest row per key. Unchanged date partitions are scanned without a join."""
        if not self.keys or len(versions) <= 1:
            return self._scan(versions)
        base = self._scan(versions[:1])
        changes = self._scan(versions[1:])
        needs_merge = lit(True)
        if self.date_key:
            dates = set()
            for folder in map(self._folder, versions[1:]):
                dates.update(
                    filesystem.list_partition_values(self.spark, folder, self.date_key)
                )
            needs_merge = col(self.date_key).cast("string").isin(sorted(dates))
        unchanged = base.filter(needs_merge).join(
            changes.select(*self.keys), self.keys, "left_anti"
        )
        if len(versions) > 2:
            changes = latest_per_key(changes, self.keys, "version")
        return base.filter(~needs_merge).unionByName(unchanged).unionByName(changes)

    def _on_dates_of(self, lookup_df: DataFrame, df: DataFrame) -> DataFrame:
        if self.date_key not in lookup_df.columns:
            return df
        return df.filter(
            col(self.date_key).isin(distinct_dates(lookup_df, self.date_key))
        )

    def _present(self, df: DataFrame) -> DataFrame:
        return df.filter(col("_deleted").isNull()).select(*self.schema.names)


def _list_versions(spark: SparkSession, path: str) -> list[str]:
    return filesystem.list_partition_values(spark, path, "version")


def _read_latest_manifest(spark: SparkSession, path: str) -> dict:
    for version in reversed(_list_versions(spark, path)):
        if text := filesystem.read_text(spark, f"{path}/version={version}/{_MANIFEST}"):
            return json.loads(text)
    return {}


def replace_if_newer(*order_by: str) -> MergeRule:
    """Build a merge rule that takes the new row only if it is greater by ``order_by``."""

    def sort_key(row: Column) -> Column:
        return struct(*(row[name].alias(name) for name in order_by))

    return lambda stored, new: when(sort_key(new) > sort_key(stored), new).otherwise(
        stored
    )


def publish(df: DataFrame, path: str) -> DataFrame:
    """Atomically overwrite the table at ``path`` with ``df`` and read it back."""
    table = VersionedTable(df.sparkSession, path, df.schema)
    table.replace(df)
    return table.read()
