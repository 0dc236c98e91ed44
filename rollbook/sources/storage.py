"""Hadoop file system helpers and scratch storage for results that must survive executor loss."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from functools import cached_property
from typing import Any

from pyspark.sql import DataFrame, Observation, SparkSession

from rollbook.functions.expressions import aliased_columns
from rollbook.session import is_local


class HadoopPath:
    """A file or folder path on any Hadoop file system accessible to the session."""

    def __init__(self, spark: SparkSession, location: str):
        self.spark = spark
        self.location = location
        self._path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(location)

    def __truediv__(self, name: str) -> HadoopPath:
        child = HadoopPath(self.spark, f"{self.location}/{name}")
        child._files = self._files
        return child

    @cached_property
    def _files(self):
        return self._path.getFileSystem(self.spark._jsc.hadoopConfiguration())

    def absolute(self) -> str:
        """Return the fully qualified URI, so the catalog and file readers resolve the same path."""
        return self._files.makeQualified(self._path).toString()

    def exists(self) -> bool:
        """Return whether a file or folder exists at this path."""
        return self._files.exists(self._path)

    def names(self) -> Iterator[str]:
        """Yield the names of this folder's entries, or nothing if it does not exist."""
        if self.exists():
            for status in self._files.listStatus(self._path):
                yield status.getPath().getName()

    def make_folder(self) -> None:
        """Create the folder and its parents."""
        self._files.mkdirs(self._path)

    def touch(self) -> None:
        """Create an empty file."""
        self._files.createNewFile(self._path)

    def move_to(self, target: HadoopPath) -> None:
        """Move this file or folder to ``target``."""
        if not self._files.rename(self._path, target._path):
            raise OSError(f"could not move {self.location} to {target.location}")


class ManagedFolder(HadoopPath):
    """A newly created, uniquely named folder. Only these folders are ever deleted by path."""

    def __init__(self, spark: SparkSession, parent: str, prefix: str):
        super().__init__(spark, f"{parent}/{prefix}-{uuid.uuid4().hex}")
        self.make_folder()

    def remove(self) -> None:
        """Delete the folder recursively."""
        self._files.delete(self._path, True)

    def remove_on_exit(self) -> None:
        """Mark the folder for deletion when the application exits."""
        self._files.deleteOnExit(self._path)


_scoped_folders: ContextVar[list[ManagedFolder] | None] = ContextVar(
    "scoped_folders", default=None
)


def create_scratch_folder(spark: SparkSession, label: str) -> str:
    """A new folder under ``spark.checkpoint.dir``.

    It lasts until the enclosing :func:`scratch_scope` ends, or else until the application does.
    """
    folder = ManagedFolder(spark, _get_scratch_root(spark), f"rollbook-{label}")
    scope = _scoped_folders.get()
    if scope is None:
        folder.remove_on_exit()
    else:
        scope.append(folder)
    return folder.location


@contextmanager
def scratch_scope() -> Iterator[None]:
    """Delete the block's scratch folders on exit. Use for work that writes its result elsewhere."""
    folders: list[ManagedFolder] = []
    token = _scoped_folders.set(folders)
    try:
        yield
    finally:
        _scoped_folders.reset(token)
        for folder in folders:
            folder.remove()


class IterationState:
    """Scratch storage for a loop in which each iteration's result replaces the previous one."""

    def __init__(self, spark: SparkSession):
        self._parent = create_scratch_folder(spark, "iteration")
        self._current: ManagedFolder | None = None

    def advance(
        self, df: DataFrame, *agg_exprs: str
    ) -> tuple[DataFrame, *tuple[Any, ...]]:
        """Materialize as in :func:`materialize_with_metrics`, then delete the previous result."""
        folder = ManagedFolder(df.sparkSession, self._parent, "step")
        result = _write_with_metrics(df, folder.location, agg_exprs)
        if self._current:
            self._current.remove()
        self._current = folder
        return result


def materialize(df: DataFrame) -> DataFrame:
    """Write ``df`` to scratch storage and read it back, truncating its lineage.

    Unlike a cache, the copy survives executor loss. Unlike a checkpoint, it is columnar, so
    downstream steps still benefit from column pruning and predicate pushdown.
    """
    return _write_and_reload(df, create_scratch_folder(df.sparkSession, "step"))


def materialize_with_metrics(
    df: DataFrame, *agg_exprs: str
) -> tuple[DataFrame, *tuple[Any, ...]]:
    """Return the :func:`materialize` result, followed by aggregates observed during the write."""
    return _write_with_metrics(
        df, create_scratch_folder(df.sparkSession, "step"), agg_exprs
    )


def _write_and_reload(df: DataFrame, path: str) -> DataFrame:
    df.write.mode("append").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def _write_with_metrics(df: DataFrame, path: str, agg_exprs: tuple[str, ...]) -> tuple:
    observation = Observation()
    metrics = {f"total_{index}": expr for index, expr in enumerate(agg_exprs)}
    stored_df = _write_and_reload(
        df.observe(observation, *aliased_columns(**metrics)), path
    )
    values = observation.get
    return stored_df, *(values[name] for name in metrics)


def _get_scratch_root(spark: SparkSession) -> str:
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if root:
        return root
    if not is_local(spark):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that all executors can reach"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="rollbook-"))
    return sc.getCheckpointDir()
