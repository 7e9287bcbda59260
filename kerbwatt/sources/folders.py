"""File system utilities for local, HDFS and object store paths."""

from __future__ import annotations

import os
import tempfile
import threading
import uuid
from collections.abc import Callable
from datetime import UTC, datetime
from functools import cached_property
from weakref import WeakKeyDictionary

from pyspark.sql import SparkSession

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"
# Sibling directory where replaced tables are archived. Spark readers skip names that begin with an underscore.
SUPERSEDED = "_superseded"

_scratch_roots: WeakKeyDictionary[SparkSession, dict[str, str]] = WeakKeyDictionary()
_scratch_lock = threading.Lock()


class Folder:
    """A Hadoop path wrapper with the file operations that DataFrame readers and writers lack."""

    def __init__(self, spark: SparkSession, path: str | os.PathLike) -> None:
        self.spark = spark
        self.path = os.fspath(path).rstrip("/")

    def __truediv__(self, name: str) -> Folder:
        return Folder(self.spark, f"{self.path}/{name}")

    @cached_property
    def _location(self):
        return getattr(self.spark._jvm, "org.apache.hadoop.fs.Path")(self.path)

    @cached_property
    def _file_system(self):
        return self._location.getFileSystem(self.spark._jsc.hadoopConfiguration())

    def exists(self) -> bool:
        """Return whether a file or directory exists at this path."""
        return self._file_system.exists(self._location)

    def is_same(self, other: Folder) -> bool:
        """Return whether both paths resolve to the same location."""
        return self._qualified() == other._qualified()

    def _qualified(self) -> str:
        path = self._file_system.makeQualified(self._location).toString()
        return (
            os.path.realpath(path.removeprefix("file:"))
            if path.startswith("file:")
            else path
        )

    def size(self) -> int:
        """Return the total size in bytes, including subdirectories."""
        return self._file_system.getContentSummary(self._location).getLength()

    def names(self) -> list[str]:
        """Return the directory's sorted entry names, or an empty list if it does not exist."""
        if not self.exists():
            return []
        return sorted(
            entry.getPath().getName()
            for entry in self._file_system.listStatus(self._location)
        )

    def touch(self) -> None:
        """Create an empty marker file, which becomes visible atomically on every file system."""
        self._file_system.create(self._location, True).close()

    def remove(self) -> None:
        """Delete the path recursively. Use only on data that the caller wrote during this run."""
        self._file_system.delete(self._location, True)

    def replace_with(self, write: Callable[[str], None]) -> None:
        """Call ``write`` on a staging path and swap the result into place on success.

        Existing data is archived under ``SUPERSEDED``. If this path does not exist yet, it is written directly.
        """
        parent, _, name = self.path.rpartition("/")
        parent_dir = Folder(self.spark, parent)
        write_id = f"{datetime.now(UTC):%Y%m%dT%H%M%S}-{uuid.uuid4().hex[:8]}"
        write_dir = (
            parent_dir / f"_writing-{write_id}-{name}" if self.exists() else self
        )
        try:
            write(write_dir.path)
        except BaseException:
            if write_dir is not self:
                write_dir.remove()
            raise
        if write_dir is not self:
            self._move_to(parent_dir / SUPERSEDED / f"{write_id}-{name}")
            write_dir._move_to(self)

    def _move_to(self, target: Folder) -> None:
        self._file_system.mkdirs(target._location.getParent())
        if not self._file_system.rename(self._location, target._location):
            raise OSError(f"cannot move {self.path} to {target.path}")

    def create_until_exit(self) -> None:
        """Create a directory that is deleted on process exit. The path must not already exist."""
        if self.exists():
            raise FileExistsError(self.path)
        self._file_system.mkdirs(self._location)
        self._file_system.deleteOnExit(self._location)


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path for intermediate tables under the shared ``spark.checkpoint.dir`` directory.

    The path is inside a scratch root that this process creates and deletes on exit.
    """
    with _scratch_lock:
        checkpoint_dir = get_checkpoint_dir(spark)
        roots = _scratch_roots.setdefault(spark, {})
        if checkpoint_dir not in roots:
            root = Folder(spark, checkpoint_dir) / f"kerbwatt-{uuid.uuid4().hex}"
            root.create_until_exit()
            roots[checkpoint_dir] = root.path
    return f"{roots[checkpoint_dir]}/{prefix}-{uuid.uuid4().hex[:12]}"


def clear_scratch(spark: SparkSession) -> None:
    """Delete this session's scratch directories, e.g. to free space in a long-running session.

    This invalidates any previously returned DataFrames that read from them.
    """
    with _scratch_lock:
        for root in _scratch_roots.pop(spark, {}).values():
            Folder(spark, root).remove()


def get_checkpoint_dir(spark: SparkSession) -> str:
    """Return the configured checkpoint directory, falling back to the system temp directory in local mode only."""
    if (
        checkpoint_dir := spark.conf.get(CHECKPOINT_DIR_KEY, None)
        or spark.sparkContext.getCheckpointDir()
    ):
        return checkpoint_dir
    if spark.sparkContext.master.partition("[")[0] != "local":
        raise RuntimeError(
            f"set {CHECKPOINT_DIR_KEY} to a folder that every executor can reach"
        )
    return f"file:{tempfile.gettempdir()}"
