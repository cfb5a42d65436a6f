"""Upserts on plain Parquet."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import max_by
from pyspark.sql.types import LongType, StructField, StructType

from panelcast.session import create_local_df
from panelcast.sources.storage import list_complete_subdirs, write_table

VERSION = "version"


@dataclass(frozen=True)
class KeyedTable:
    """A merge-on-read table with one current row per key, stored as versioned batches of changes.

    Each upsert writes only the changed rows to its own directory, and reads resolve each key to its
    latest committed version. An interrupted write is therefore never visible and is safe to retry.
    A full snapshot is also written every ``snapshot_every`` versions, and reads start from the latest one.
    """

    spark: SparkSession
    folder: str
    schema: StructType
    keys: list[str]
    snapshot_every: int = 100

    def versions(self) -> list[int]:
        """Return the committed versions in ascending order."""
        return self._finished(self.folder)

    def upsert(self, df: DataFrame, version: int | None = None) -> None:
        """Upsert rows as ``version``, by default the next one. The input must have at most one row per key."""
        if version is None:
            version = max(self.versions(), default=-1) + 1
        write_table(df.select(self.schema.names), f"{self.folder}/{VERSION}={version}")
        if (
            version
            and version % self.snapshot_every == 0
            and version not in self._finished(self._snapshots)
        ):
            write_table(self.read(), f"{self._snapshots}/{VERSION}={version}")

    def changes(self, after: int = -1) -> DataFrame:
        """Return the rows from versions newer than ``after`` (all by default), with their version column."""
        return self._scan(
            self.folder, [version for version in self.versions() if version > after]
        )

    def read(self) -> DataFrame:
        """Return the latest row for each key."""
        latest_snapshot = self._finished(self._snapshots)[-1:]
        df = self.changes(*latest_snapshot)
        if latest_snapshot:
            df = df.unionByName(self._scan(self._snapshots, latest_snapshot))
        latest_values = [
            max_by(name, VERSION).alias(name)
            for name in self.schema.names
            if name not in self.keys
        ]
        return df.groupBy(self.keys).agg(*latest_values)

    @property
    def _snapshots(self) -> str:
        return f"{self.folder}/_snapshots"

    def _finished(self, base_dir: str) -> list[int]:
        return sorted(
            int(name.removeprefix(f"{VERSION}="))
            for name in list_complete_subdirs(self.spark, base_dir)
        )

    def _scan(self, base_dir: str, versions: list[int]) -> DataFrame:
        schema = StructType([*self.schema.fields, StructField(VERSION, LongType())])
        if not versions:
            return create_local_df(self.spark, [], schema.toDDL())
        paths = [f"{base_dir}/{VERSION}={version}" for version in versions]
        return (
            self.spark.read.schema(schema).option("basePath", base_dir).parquet(*paths)
        )
