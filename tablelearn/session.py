"""Session helpers: shared work folders, lineage cuts and table reads."""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one Parquet table `<data_dir>/<name>.parquet`."""
    return spark.read.parquet(os.path.join(data_dir, f"{name}.parquet"))


def _is_local(spark: SparkSession) -> bool:
    return spark.sparkContext.master.startswith("local")


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by `spark.checkpoint.dir`.

    On a cluster the folder must be set by whoever runs the session, because every executor must
    reach it. Only a local session without the setting gets a fresh folder of its own.
    """
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        current = sc.getCheckpointDir()
        if current:
            return current
        if not _is_local(spark):
            raise RuntimeError(
                "spark.checkpoint.dir is not set; point it at a folder every executor can reach"
            )
        root = tempfile.mkdtemp(prefix="tablelearn-ckpt-")
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(root)
    return root


def new_work_dir(spark: SparkSession, purpose: str) -> str:
    """A fresh, not yet existing folder under the shared checkpoint folder."""
    root = checkpoint_root(spark)
    return f"{root.rstrip('/')}/tablelearn/{purpose}-{uuid.uuid4().hex}"


# Stage tables written by this process; only these may be deleted again.
_stages: set[str] = set()


def write_stage_at(df: DataFrame, prefix: str, partition_by: tuple[str, ...] = ()) -> str:
    """Write `df` to a new folder whose name starts with `prefix`; returns the folder."""
    path = f"{prefix}-{uuid.uuid4().hex}"
    df.write.partitionBy(*partition_by).parquet(path)
    _stages.add(path)
    return path


def write_stage(df: DataFrame, purpose: str = "stage") -> tuple[DataFrame, str]:
    """Write `df` to a new stage table and return it read back, with the table's folder."""
    root = checkpoint_root(df.sparkSession)
    path = write_stage_at(df, f"{root.rstrip('/')}/tablelearn/{purpose}")
    # The schema is known, so reading back skips inferring it from the file footers.
    return df.sparkSession.read.schema(df.schema).parquet(path), path


def delete_stage(spark: SparkSession, path: str) -> None:
    """Delete a stage table that `write_stage` made in this process, once nothing reads it."""
    if path not in _stages:
        raise ValueError(f"not a stage table of this session: {path}")
    target = spark._jvm.org.apache.hadoop.fs.Path(path)
    target.getFileSystem(spark._jsc.hadoopConfiguration()).delete(target, True)
    _stages.discard(path)


def cut_lineage(df: DataFrame) -> DataFrame:
    """Materialize `df` as a Parquet table in the shared checkpoint folder and read it back.

    Used where an iterative job would otherwise grow its plan with every round, and where a
    result must not change if a lost task is recomputed (sampled range boundaries, hashed
    numbering). The table lives in the reliable checkpoint folder, so a lost executor does not
    lose it, and writing it computes `df` once (an eager RDD checkpoint computes it twice).
    """
    return write_stage(df)[0]
