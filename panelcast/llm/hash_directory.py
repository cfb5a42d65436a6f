"""The directory of an extendible hash index, which maps key ranges to buckets."""

from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import broadcast, col, shiftright

KEY_BITS = 63
# Cap the directory at about a million slots to bound its broadcast size. Buckets at this depth may overflow.
MAX_DEPTH = 20
NO_FILE = -1


def directory_slot(depth: int) -> Column:
    """Return the leading ``depth`` bits of the ``key`` column."""
    return shiftright("key", KEY_BITS - depth)


@dataclass(frozen=True)
class Directory:
    """A mapping from each key prefix (slot) to its bucket's local depth and the generation that wrote its file.

    A bucket of local depth d holds the keys that share its d-bit prefix, and its ID is a 1 bit
    followed by that prefix. All slots in that key range point to it.
    """

    local_depths: np.ndarray
    generations: np.ndarray

    @classmethod
    def empty(cls) -> "Directory":
        """Create a directory with a single slot whose bucket covers all keys."""
        return cls(np.zeros(1, np.int64), np.full(1, NO_FILE))

    @classmethod
    def from_table(cls, table: pa.Table) -> "Directory":
        """Deserialize a directory from the output of ``to_table``."""
        table = table.sort_by("slot")
        return cls(table["local_depth"].to_numpy(), table["generation"].to_numpy())

    def to_table(self) -> pa.Table:
        """Serialize the directory to an Arrow table with one row per ``slot``."""
        columns = {
            "bucket": self.buckets,
            "local_depth": self.local_depths,
            "generation": self.generations,
        }
        return pa.table({"slot": np.arange(1 << self.depth), **columns})

    @property
    def depth(self) -> int:
        """The global depth: the number of leading key bits used to select a slot."""
        return len(self.local_depths).bit_length() - 1

    @property
    def buckets(self) -> np.ndarray:
        """The bucket ID for each slot."""
        return (np.arange(1 << self.depth) + (1 << self.depth)) >> (
            self.depth - self.local_depths
        )

    def files(self) -> set[tuple[int, int]]:
        """Return ``(generation, bucket)`` for every bucket that has a file."""
        has_file = self.generations != NO_FILE
        return set(
            zip(
                self.generations[has_file].tolist(),
                self.buckets[has_file].tolist(),
                strict=True,
            )
        )

    def totals(self, histogram: np.ndarray) -> np.ndarray:
        """Return each slot's bucket total, given a histogram over key prefixes of at least ``depth`` bits."""
        slot_totals = histogram.reshape(1 << self.depth, -1).sum(axis=1)
        buckets = self.buckets
        return np.bincount(buckets, slot_totals)[buckets]

    def doubled(self) -> "Directory":
        """Return a directory with twice as many slots pointing to the same buckets."""
        return Directory(
            np.repeat(self.local_depths, 2), np.repeat(self.generations, 2)
        )

    def split(self, histogram: np.ndarray, capacity: int) -> "Directory":
        """Split buckets that exceed ``capacity`` on their next key bit, up to the depth of ``histogram``.

        The directory doubles only when splitting a bucket whose local depth equals the global depth.
        """
        directory = self
        histogram_depth = len(histogram).bit_length() - 1
        while (
            needs_split := (directory.totals(histogram) > capacity)
            & (directory.local_depths < histogram_depth)
        ).any():
            if directory.local_depths[needs_split].max() == directory.depth:
                directory = directory.doubled()
                needs_split = np.repeat(needs_split, 2)
            directory = replace(
                directory, local_depths=directory.local_depths + needs_split
            )
        return directory

    def pointing(self, slot_mask: np.ndarray, generation: int) -> "Directory":
        """Return a copy in which the slots selected by ``slot_mask`` point to the files of ``generation``."""
        return replace(
            self, generations=np.where(slot_mask, generation, self.generations)
        )

    def route(self, df: DataFrame, generation: int) -> DataFrame:
        """Add the ``bucket`` for each ``key`` and repartition to one partition per bucket in ``generation``."""
        slots = np.flatnonzero(self.generations == generation)
        buckets, partition_ids = np.unique(self.buckets[slots], return_inverse=True)
        routing_table = pa.table(
            {
                "slot": slots,
                "bucket": buckets[partition_ids],
                "owner": partition_ids.astype(np.int32),
            }
        )
        routing_table = broadcast(df.sparkSession.createDataFrame(routing_table))
        routed = df.join(routing_table, directory_slot(self.depth) == col("slot"))
        return routed.repartitionById(max(len(buckets), 1), "owner").drop(
            "slot", "owner"
        )
