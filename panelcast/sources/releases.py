"""Sets of tables published atomically as numbered versions.

A draft writes its tables to its own directory and is committed by a single rename that publishes
their manifest. Files are immutable, so an interrupted run affects neither readers nor earlier
versions. A manifest can reference tables or individual month partitions from earlier versions, so
a new version writes only what changed and a rollback writes only metadata.

    versions/<n>/manifest.json   each table's schema and data directories
    versions/<n>/summary.json    metrics observed while writing the tables
    data/<draft>/<table>/        Parquet files
"""

import uuid
from collections import defaultdict
from collections.abc import Collection, Iterator, Sequence
from dataclasses import dataclass, replace
from datetime import date
from functools import reduce

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql.functions import lit, trunc
from pyspark.sql.types import StructType

from panelcast.columns import DATE, MONTH
from panelcast.session import create_local_df
from panelcast.sources.monthly import get_month_ranges, filter_by_periods
from panelcast.sources.storage import (
    glob_paths,
    publish_documents,
    read_document,
    write_table,
)
from panelcast.sources.tables import InputError

_MANIFEST = "manifest.json"
_SUMMARY = "summary.json"


class ConcurrentReleaseError(RuntimeError):
    """Raised when another run has published a version since this run's draft was created."""


@dataclass(frozen=True)
class Release:
    """A single version of the tables. It always reads the same files, regardless of later releases."""

    spark: SparkSession
    folder: str
    manifest: dict

    @property
    def version(self) -> int:
        """The version number, starting at 1."""
        return self.manifest["version"]

    @property
    def parent(self) -> int:
        """The version this release is based on or restores, or 0 for the first release."""
        return self.manifest.get("restores", self.version - 1)

    @property
    def names(self) -> list[str]:
        """The names of the tables in this release."""
        return list(self.manifest["tables"])

    def summary(self) -> dict:
        """Return the metrics observed at write time, keyed by table name."""
        return read_document(
            self.spark, f"{self.folder}/versions/{self.version}/{_SUMMARY}"
        )

    def path(self, name: str) -> str:
        """Return the directory for an artifact that handles its own persistence, such as a model."""
        return f"{self.folder}/{self.manifest['draft']}/{name}"

    def months(self, name: str) -> list[date]:
        """Return the non-empty months of a month-partitioned table in ascending order."""
        return sorted(map(date.fromisoformat, self.manifest["tables"][name]["months"]))

    def table(self, name: str) -> DataFrame:
        """Read a table from this release."""
        entry = self._entry(name)
        schema = StructType.fromJson(entry["schema"])
        if "months" not in entry:
            return self.spark.read.schema(schema).parquet(
                f"{self.folder}/{entry['draft']}/{name}"
            )

        partitions_by_dir = defaultdict(list)
        for month, draft in entry["months"].items():
            partitions_by_dir[f"{self.folder}/{draft}/{name}"].append(
                f"{MONTH}={month}"
            )
        dfs = [
            self.spark.read.schema(schema)
            .option("basePath", base_dir)
            .parquet(*(f"{base_dir}/{part}" for part in partitions))
            for base_dir, partitions in partitions_by_dir.items()
        ]
        return (
            reduce(DataFrame.union, dfs)
            if dfs
            else create_local_df(self.spark, [], schema.toDDL())
        )

    def not_shared_with(self, other: "Release", name: str) -> DataFrame:
        """Read a table, skipping files shared with ``other``. Only the returned rows can differ between the two."""
        entry = self._entry(name)
        other_entry = other._entry(name)
        if "months" not in entry:
            return self.table(name).filter(lit(entry != other_entry))
        changed_months = dict(
            entry["months"].items() - other_entry.get("months", {}).items()
        )
        return replace(
            self,
            manifest=self.manifest
            | {"tables": {name: entry | {"months": changed_months}}},
        ).table(name)

    def drafts(self) -> set[str]:
        """Return the draft directories under ``data`` that this version references."""
        draft_maps = [
            entry.get("months", {"": entry.get("draft")})
            for entry in self.manifest["tables"].values()
        ]
        return {
            self.manifest["draft"],
            *(draft for draft_map in draft_maps for draft in draft_map.values()),
        }

    def _entry(self, name: str) -> dict:
        if name not in self.names:
            raise InputError(
                f"Version {self.version} in {self.folder} has no table {name}."
            )
        return self.manifest["tables"][name]


class ReleaseStore:
    """Manages the releases stored under a root directory."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark, self.folder = spark, str(folder)

    def versions(self) -> list[int]:
        """Return the published version numbers in ascending order."""
        manifest_paths = glob_paths(self.spark, f"{self.folder}/versions/*/{_MANIFEST}")
        return sorted(int(path.split("/")[-2]) for path in manifest_paths)

    def current(self) -> Release | None:
        """Return the latest release, or ``None`` if nothing has been published."""
        versions = self.versions()
        return self._read(versions[-1]) if versions else None

    def open(self, version: int | None = None) -> Release:
        """Load a release, by default the latest. Raise ``InputError`` if it was never published."""
        versions = self.versions()
        if not versions or version not in (None, *versions):
            raise InputError(
                f"{self.folder} holds no release{'' if version is None else f' of version {version}'}."
            )
        return self._read(version or versions[-1])

    def lineage(self) -> Iterator[Release]:
        """Yield the current release and its ancestors, newest first, skipping versions rolled back by ``restore``."""
        release = self.current()
        while release:
            yield release
            release = self._read(release.parent) if release.parent else None

    def find(self, label: str | None) -> Release | None:
        """Return the release with this label, unless it was rolled back. Idempotent jobs check this before running."""
        releases = self.lineage() if label else ()
        return next(
            (release for release in releases if release.manifest["label"] == label),
            None,
        )

    def restore(self, version: int) -> Release:
        """Roll back by republishing ``version`` as the next one. No-op if the current release has the same files."""
        target, current = self.open(version), self.open()
        if target.manifest["draft"] == current.manifest["draft"]:
            return current
        manifest = target.manifest | {
            "version": current.version + 1,
            "label": None,
            "restores": target.version,
        }
        return _publish(replace(target, manifest=manifest), target.summary())

    def unused_folders(self, keep_last: int | None = None) -> list[str]:
        """List directories unreferenced by the last ``keep_last`` (or all) versions, except drafts that may still commit."""
        if keep_last is not None and keep_last < 1:
            raise ValueError("At least the current version must be kept.")
        versions = self.versions()
        referenced = {
            draft
            for version in versions[-(keep_last or 0) :]
            for draft in self._read(version).drafts()
        }
        dir_names = [
            path.rpartition("/")[2]
            for path in glob_paths(self.spark, f"{self.folder}/data/[0-9]*-*")
        ]
        candidates = {
            f"data/{name}"
            for name in dir_names
            if int(name.partition("-")[0]) <= max(versions, default=0)
        }
        return [f"{self.folder}/{draft}" for draft in sorted(candidates - referenced)]

    def draft(self, label: str | None = None) -> "Draft":
        """Create a draft of the next version, based on the current release."""
        return Draft(self, self.current(), label)

    def _read(self, version: int) -> Release:
        manifest = read_document(
            self.spark, f"{self.folder}/versions/{version}/{_MANIFEST}"
        )
        return Release(self.spark, self.folder, manifest)


class Draft:
    """An uncommitted version built on top of ``base``. Different tables may be written concurrently."""

    def __init__(self, store: ReleaseStore, base: Release | None, label: str | None):
        version = base.version + 1 if base else 1
        self._own = f"data/{version}-{uuid.uuid4().hex[:12]}"
        self._tables = {}
        self._summary = {}
        manifest = {
            "version": version,
            "label": label,
            "draft": self._own,
            "tables": self._tables,
        }
        self.base = base
        self.release = Release(store.spark, store.folder, manifest)

    def write(
        self,
        name: str,
        df: DataFrame,
        by_month: bool = False,
        metrics: Sequence[Column] = (),
    ) -> DataFrame:
        """Write a table and read it back. Aggregate ``metrics`` for the summary are observed during the write."""
        path = self.release.path(name)
        observation = Observation()
        df = df.withColumn(MONTH, trunc(DATE, "month")) if by_month else df
        write_table(
            df.observe(observation, *metrics) if metrics else df,
            path,
            [MONTH] if by_month else (),
        )
        if metrics:
            self._summary[name] = observation.get

        location = {"draft": self._own}
        if by_month:
            partition_dirs = glob_paths(df.sparkSession, f"{path}/{MONTH}=*")
            location = {
                "months": {
                    partition_dir.rpartition("=")[2]: self._own
                    for partition_dir in partition_dirs
                }
            }
        self._tables[name] = {"schema": df.schema.toNullable().jsonValue(), **location}
        return self.release.table(name)

    def replace_months(
        self, name: str, df: DataFrame, months: Collection[date]
    ) -> DataFrame:
        """Replace the given month partitions of a table. Other partitions still reference the base release's files."""
        entry = self.base.manifest["tables"][name]
        columns = [
            column
            for column in StructType.fromJson(entry["schema"]).names
            if column != MONTH
        ]
        self.write(
            name,
            filter_by_periods(df, *get_month_ranges(months)).select(columns),
            by_month=True,
        )
        unchanged = {
            month: draft
            for month, draft in entry["months"].items()
            if date.fromisoformat(month) not in months
        }
        self._tables[name]["months"] |= unchanged
        return self.release.table(name)

    def keep(self, name: str) -> None:
        """Reuse a table from the base release without copying its data."""
        self._tables[name] = self.base.manifest["tables"][name]

    def commit(self) -> Release:
        """Publish the draft. Raise ``ConcurrentReleaseError`` if another run has already published this version."""
        return _publish(self.release, self._summary)


def _publish(release: Release, summary: dict) -> Release:
    documents = {_SUMMARY: summary, _MANIFEST: release.manifest}
    staging = release.path(f"_unpublished-{uuid.uuid4().hex}")
    target = f"{release.folder}/versions/{release.version}"
    if not publish_documents(release.spark, documents, staging, target):
        raise ConcurrentReleaseError(
            f"Another run published version {release.version} in {release.folder} first."
        )
    return release
