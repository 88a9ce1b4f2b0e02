"""Additive totals kept up to date by numbered batches of signed changes."""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablelearn.session import delete_stage, write_stage_at

_NAME = re.compile(r"(batch|changes)-(\d{19})-[0-9a-f]{32}$")


class RunningTotals:
    """A table of sums, and of `largest` values, by key in a folder, kept up by numbered batches.

    Committing a batch writes only its own changes, however large the totals are. After every
    `merge_every` batches they are merged into a new table of totals, so a read adds up few tables. A
    batch number that is already covered is skipped, so replaying a batch after a crash changes nothing;
    a table that was never finished is ignored. Batch numbers must rise, with one writer at a time.

    Keys whose sums are all zero aren't read. `largest` values never fall while a key has sums.
    """

    def __init__(self, spark: SparkSession, folder: str, schema: str, keys: list[str],
                 largest: tuple[str, ...] = (), merge_every: int = 16):
        self.spark = spark
        self.folder = folder.rstrip("/")
        self.keys = keys
        self.schema = spark.createDataFrame([], schema).schema
        self.largest = largest
        self.merge_every = merge_every
        self.sums = [c for c in self.schema.names if c not in keys and c not in largest]
        self._own: list[str] = []

    def _tables(self) -> tuple[int, list[str]]:
        """The last committed batch, and the latest totals with the changes since then."""
        path = self.spark._jvm.org.apache.hadoop.fs.Path(self.folder)
        fs = path.getFileSystem(self.spark._jsc.hadoopConfiguration())
        done: dict[str, list[tuple[int, str]]] = {"batch": [], "changes": []}
        for entry in fs.listStatus(path) if fs.exists(path) else []:
            name = _NAME.search(entry.getPath().toString())
            marker = self.spark._jvm.org.apache.hadoop.fs.Path(entry.getPath(), "_SUCCESS")
            if name and fs.exists(marker):
                done[name[1]].append((int(name[2]), entry.getPath().toString()))
        merged = max(done["batch"], default=(-1, None))
        tables = [merged, *sorted(c for c in done["changes"] if c[0] > merged[0])]
        return tables[-1][0], [path for _, path in tables if path]

    def _added_up(self, rows: DataFrame) -> DataFrame:
        merged = [(F.max if c in self.largest else F.sum)(c).cast(self.schema[c].dataType).alias(c)
                  for c in self.schema.names if c not in self.keys]
        return rows.groupBy(*self.keys).agg(*merged).select(self.schema.names)

    def read(self) -> DataFrame:
        """The totals after the last committed batch; no rows before the first."""
        _, tables = self._tables()
        if not tables:
            return self.spark.createDataFrame([], self.schema)
        totals = self._added_up(self.spark.read.schema(self.schema).parquet(*tables))
        some = F.array(*[F.col(c).cast("double") for c in self.sums])
        return totals.where(F.exists(some, lambda x: x != 0))

    def commit(self, batch: int, changes: DataFrame) -> bool:
        """Add `changes` (keys and signed sums); false if the batch was committed before."""
        last, tables = self._tables()
        if batch <= last:
            return False
        self._write("changes", batch, self._added_up(changes))
        if len(tables) >= self.merge_every:
            self._write("batch", batch, self.read())
            # Only tables that this object wrote are its to delete; those just merged stay for readers.
            kept = {path.rsplit("/", 1)[-1] for path in tables} | {path.rsplit("/", 1)[-1] for path in self._own[-2:]}
            for path in [p for p in self._own if p.rsplit("/", 1)[-1] not in kept]:
                delete_stage(self.spark, path)
                self._own.remove(path)
        return True

    def _write(self, kind: str, batch: int, rows: DataFrame) -> None:
        self._own.append(write_stage_at(rows, f"{self.folder}/{kind}-{batch:019d}"))
