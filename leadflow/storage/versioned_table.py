"""A keyed, merge-on-read Parquet table that supports upserts and deletes without a full rewrite.

Each commit writes a delta layer: a directory of changed rows that becomes visible only once its
commit marker exists, so an interrupted write leaves the table unchanged. Reads merge the layers.
When the deltas grow large relative to the base layer, they are compacted into a full snapshot, so
write cost scales with change volume rather than table size. Concurrent writers are not supported.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from functools import reduce
from operator import and_
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, StructField, StructType

from leadflow.schemas import empty_table
from leadflow.storage.files import HadoopFileSystem, join_path
from leadflow.storage.lookups import build_key_filter

# Tombstone column: committing a row with this set to true deletes its key from the table.
DELETED = "_deleted"

_COMMIT_MARKER = "_COMMITTED"
_CHANGES = "changes"
_FULL = "full"

# Compact once the layer count exceeds this limit, regardless of delta size.
_MAX_LAYERS = 512


class _Layer(NamedTuple):
    version: int
    kind: str


class VersionedTable:
    """A versioned table stored in `folder`. Append-only if no `key` is given.

    Versions are assigned by the caller and must increase. Rewriting a version is a no-op, so
    replaying a micro-batch or rerunning a job is idempotent. Compaction is skipped while the table
    has at most `min_layers` layers.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        schema: StructType | str,
        key: Sequence[str] = (),
        min_layers: int = 8,
    ):
        parsed_schema = (
            StructType.fromDDL(schema) if isinstance(schema, str) else schema
        )
        self._spark = spark
        self._files = HadoopFileSystem(spark)
        self._folder = folder
        self._schema = parsed_schema.toNullable()
        self._key = list(key)
        self._min_layers = min_layers
        self._written: list[_Layer] = []

    def exists(self) -> bool:
        """Return whether any version has been committed."""
        return bool(self._committed())

    def versions(self) -> list[int]:
        """Return the versions whose `changes` are still retained, oldest first."""
        return [layer.version for layer in self._committed() if layer.kind == _CHANGES]

    def next_version(self) -> int:
        """Return the lowest version that can still be written."""
        return max((layer.version for layer in self._committed()), default=-1) + 1

    def commit(self, df: DataFrame, version: int) -> None:
        """Upsert `df`, which must have one row per key."""
        if version < self.next_version():
            return
        # Sort by the first column so that lookups can skip most Parquet pages and files.
        sort_column = self._schema.names[0]
        self._write(df.sortWithinPartitions(sort_column), _Layer(version, _CHANGES))
        if self._is_worth_merging():
            self._save_in_full(self.read().orderBy(sort_column), version)

    def replace(self, df: DataFrame, version: int) -> None:
        """Overwrite the table with `df`."""
        if version >= self.next_version():
            self._save_in_full(df, version)

    def changes(self, version: int) -> DataFrame:
        """Return the rows upserted in `version`."""
        return self._present(self._load([_Layer(version, _CHANGES)]))

    def read(self, version: int | None = None) -> DataFrame:
        """Read the table as of `version`, defaulting to the latest."""
        return self._merge(self._layers(version), lambda df: df)

    def rows_for(
        self, keys: DataFrame, version: int, extra_condition: Column | None = None
    ) -> DataFrame:
        """Look up the rows matching `keys` as of `version`, using `build_key_filter`.

        The lookup must use only columns that upserts never modify.
        """
        layers = self._layers(version)
        if not layers:
            return empty_table(self._spark, self._schema)
        return self._merge(layers, build_key_filter(keys, extra_condition))

    def _merge(
        self, layers: list[_Layer], row_filter: Callable[[DataFrame], DataFrame]
    ) -> DataFrame:
        """Merge layers by key. Only the deltas are aggregated; the large base is anti-joined."""
        if not layers:
            return empty_table(self._spark, self._schema)
        if len(layers) == 1 or not self._key:
            return self._present(row_filter(self._load(layers)))
        base = row_filter(self._load(layers[:1]))
        # Versions are zero-padded in directory names, so the greatest path is the latest version.
        deltas = row_filter(
            self._load(layers[1:]).withColumn("_path", F.col("_metadata.file_path"))
        )
        latest_values = F.max_by(
            F.struct(*base.drop(*self._key).columns), "_path"
        ).alias("_values")
        latest = (
            deltas.groupBy(*self._key)
            .agg(latest_values)
            .select(*self._key, "_values.*")
        )
        key_conditions = (
            F.col(f"old.{name}").eqNullSafe(F.col(f"new.{name}")) for name in self._key
        )
        unchanged = base.alias("old").join(
            deltas.alias("new"), reduce(and_, key_conditions), "anti"
        )
        return self._present(unchanged.unionByName(latest))

    def _present(self, df: DataFrame) -> DataFrame:
        return df.where(~F.col(DELETED)).select(*self._schema.names)

    def _is_worth_merging(self) -> bool:
        layers = self._layers()
        if len(layers) <= self._min_layers:
            return False
        base_size, *delta_sizes = (
            self._files.usage(self._path(layer)).bytes for layer in layers
        )
        return 2 * sum(delta_sizes) >= base_size or len(layers) > _MAX_LAYERS

    def _save_in_full(self, df: DataFrame, version: int) -> None:
        """Write a full snapshot, then delete obsolete layers written by this instance.

        The previous generation is retained for in-flight readers.
        """
        min_retained_version = min(
            (layer.version for layer in self._layers()), default=0
        )
        self._write(df, _Layer(version, _FULL))
        for layer in [
            layer for layer in self._written if layer.version < min_retained_version
        ]:
            self._files.discard(self._path(layer))
            self._written.remove(layer)

    def _layers(self, version: int | None = None) -> list[_Layer]:
        """Return the layers of a version: its latest full snapshot, if any, and later deltas."""
        committed = self._committed()
        visible = [
            layer for layer in committed if version is None or layer.version <= version
        ]
        base_index = max(
            (i for i, layer in enumerate(visible) if layer.kind == _FULL), default=0
        )
        return visible[base_index:]

    def _committed(self) -> list[_Layer]:
        markers = self._files.matching(join_path(self._folder, "*-*", _COMMIT_MARKER))
        name_parts = (marker.split("/")[-2].split("-") for marker in markers)
        return [_Layer(int(version), kind) for version, kind in name_parts]

    def _write(self, df: DataFrame, layer: _Layer) -> None:
        cast_columns = (
            F.col(field.name).cast(field.dataType) for field in self._schema
        )
        is_deleted = (
            F.col(DELETED) if DELETED in df.columns else F.lit(False).alias(DELETED)
        )
        df.select(*cast_columns, is_deleted).write.mode("overwrite").parquet(
            self._path(layer)
        )
        self._files.touch(join_path(self._path(layer), _COMMIT_MARKER))
        self._written.append(layer)

    def _load(self, layers: list[_Layer]) -> DataFrame:
        storage_schema = StructType(
            [*self._schema, StructField(DELETED, BooleanType())]
        )
        return self._spark.read.schema(storage_schema).parquet(*map(self._path, layers))

    def _path(self, layer: _Layer) -> str:
        return join_path(self._folder, f"{layer.version:010d}-{layer.kind}")
