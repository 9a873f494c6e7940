"""Tables that streams keep up to date: snapshots plus the changes made since.

A micro-batch writes what it changes to a folder of its own, and every so often
all changes are folded into a new snapshot.  Reading takes the last snapshot and
the few batches after it, however long the stream has run.  Folding is a maximum
or a sum, so the order of batches does not matter.  A batch that runs again
after a failure replaces its own folders and sees the table as it was before.
Nothing else is overwritten or deleted; folders before the last snapshot can be
archived by their owner.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from ratings_engine.sources.tables import path_exists, subfolders

SNAPSHOT_EVERY = 20


class KeptTable:
    """A table at ``path`` whose rows are combined by ``fold``."""

    def __init__(self, spark: SparkSession, path: str, schema: str, fold: Callable[[DataFrame], DataFrame],
                 snapshot_every: int = SNAPSHOT_EVERY):
        self.spark, self.path, self.schema, self.fold = spark, path, schema, fold
        self.snapshot_every = snapshot_every

    def _folder(self, kind: str, epoch: int) -> str:
        return f"{self.path}/{kind}/epoch={epoch}"

    def _epochs(self, kind: str) -> list[int]:
        """Batches whose folder of this kind is complete."""
        names = subfolders(self.spark, f"{self.path}/{kind}")
        epochs = sorted(int(name.removeprefix("epoch=")) for name in names if name.startswith("epoch="))
        return [e for e in epochs if path_exists(self.spark, f"{self._folder(kind, e)}/_SUCCESS")]

    def _read(self, folders: list[str]) -> DataFrame:
        if not folders:
            return self.spark.createDataFrame([], self.schema)
        return self.spark.read.schema(self.schema).parquet(*folders)

    def read(self, before: int | None = None) -> DataFrame:
        """The table now, or as it was before a batch."""
        def past(kind: str) -> list[int]:
            return [e for e in self._epochs(kind) if before is None or e < before]

        last = past("snapshots")[-1:]
        later = [self._folder("changes", e) for e in past("changes") if not last or e > last[0]]
        return self.fold(self._read([self._folder("snapshots", e) for e in last] + later))

    def changes(self, epoch: int) -> DataFrame:
        """What a batch brought, folded within the batch only."""
        return self._read([self._folder("changes", epoch)])

    def start_from(self, rows: DataFrame) -> None:
        """Makes ``rows`` the first snapshot, unless the table has one."""
        if not self._epochs("snapshots"):
            rows.write.mode("overwrite").parquet(self._folder("snapshots", -1))

    def append(self, batch: DataFrame, epoch: int) -> None:
        """Folds a micro-batch into the table."""
        self.fold(batch).write.mode("overwrite").parquet(self._folder("changes", epoch))
        if (epoch + 1) % self.snapshot_every == 0:
            whole = self.fold(self.read(before=epoch).unionByName(self.changes(epoch)))
            whole.write.mode("overwrite").parquet(self._folder("snapshots", epoch))
