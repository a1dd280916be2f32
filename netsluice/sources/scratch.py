"""Temporary storage in the cluster's shared checkpoint directory and the executor cache."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import ExitStack, contextmanager

from pyspark.sql import DataFrame, SparkSession

from netsluice.session import configure, is_local
from netsluice.sources.files import Folder


def shared_root(spark: SparkSession) -> str:
    """The folder named by `spark.checkpoint.dir`. Only a local session may leave it unset."""
    root = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    if root:
        return root
    if not is_local(spark):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that every executor can reach"
        )
    spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="netsluice-"))
    return spark.sparkContext.getCheckpointDir()


def new_output_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path in the shared directory for output that outlives the application."""
    return f"{shared_root(spark)}/{prefix}-{uuid.uuid4().hex}"


def materialize(rows: DataFrame) -> DataFrame:
    """Write `rows` to a temporary table in the shared directory and read it back.

    This truncates lineage in a way that survives executor loss, and gives the optimizer accurate
    size statistics. The table is deleted on application exit.
    """
    return ScratchSpace(rows.sparkSession).table(rows)


class ScratchSpace:
    """Temporary tables in the shared directory, deleted when the `with` block or the application exits."""

    def __init__(self, spark: SparkSession):
        self._root = Folder(configure(spark), shared_root(spark))
        self._name = f"step-{uuid.uuid4().hex}"

    def __enter__(self) -> ScratchSpace:
        return self

    def __exit__(self, *_) -> None:
        self.remove()

    def remove(self) -> None:
        """Delete all tables in this scratch space."""
        self._root.remove(self._name)

    def table(self, rows: DataFrame) -> DataFrame:
        """Write `rows` to a temporary Parquet table and read it back."""
        spark = rows.sparkSession
        path = f"{self._root.path}/{self._name}/{uuid.uuid4().hex}"
        with _shuffle_cleanup(spark):
            rows.write.parquet(path)
        self._root.remove_at_exit(self._name)
        return spark.read.schema(rows.schema).parquet(path)


@contextmanager
def _shuffle_cleanup(spark: SparkSession) -> Iterator[None]:
    """Enable shuffle file cleanup after each query, so the files do not accumulate in a multi-step job.

    This is not enabled session-wide, because a second action on a DataFrame would find its shuffle files missing.
    """
    key = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
    with ExitStack() as stack:
        if spark.conf.get(key, None) is None:
            spark.conf.set(key, "true")
            stack.callback(spark.conf.unset, key)
        yield


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist `rows` for the duration of a `with` block. Lost partitions are recomputed from lineage."""
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()
