"""File system helpers for the cluster's shared storage, which holds checkpoints and temporary files."""

import re
import tempfile
import uuid
from contextvars import ContextVar
from typing import Self

from pyspark.sql import DataFrame, SparkSession

from heatrun.settings import is_local

# Checkpoint subfolder of a streaming job, relative to its output location.
STREAM_CHECKPOINT_DIR = "_checkpoint"

_CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"
_GLOB_CHAR_PATTERN = re.compile(r"[\\*?\[\]{}]")
_TRACKED_WORKSPACES: ContextVar[list | None] = ContextVar("workspaces", default=None)


class WorkspaceTracker:
    """Track the folders :func:`create_workspace` creates in ``with`` blocks, for cleanup before the application exits."""

    def __init__(self):
        self._made, self._token = [], None

    def __enter__(self) -> Self:
        self._token = _TRACKED_WORKSPACES.set(self._made)
        return self

    def __exit__(self, *error) -> None:
        _TRACKED_WORKSPACES.reset(self._token)

    def release(self) -> None:
        """Delete the tracked folders. Call this only after their last reader has persisted its result."""
        while self._made:
            filesystem, path = self._made.pop()
            filesystem.delete(path, True)
            filesystem.cancelDeleteOnExit(path)


def get_shared_dir(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``, made ready for ``DataFrame.checkpoint``.

    Only a local session without the setting gets a temporary folder; on a cluster that
    folder would vanish with its machine, so a missing setting is an error there.
    """
    sc = spark.sparkContext
    folder = spark.conf.get(_CHECKPOINT_DIR_KEY, None) or sc.getCheckpointDir()
    if folder is None:
        if not is_local(spark):
            raise RuntimeError(
                f"Set {_CHECKPOINT_DIR_KEY} to a folder that all executors share"
            )
        folder = tempfile.mkdtemp(prefix="heatrun-")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(folder)
    return folder.rstrip("/")


def create_workspace(spark: SparkSession, prefix: str) -> str:
    """Create a uniquely named folder on shared storage that is deleted on release or when the application exits."""
    location = f"{get_shared_dir(spark)}/{prefix}-{uuid.uuid4().hex}"
    filesystem, path = _resolve_hadoop_path(spark, location)
    filesystem.mkdirs(path)
    filesystem.deleteOnExit(path)
    if (tracked := _TRACKED_WORKSPACES.get()) is not None:
        tracked.append((filesystem, path))
    return location


def qualify_path(spark: SparkSession, location: str) -> str:
    """Return the fully qualified path, including the scheme of the file system Spark would use for it."""
    filesystem, path = _resolve_hadoop_path(spark, location)
    return filesystem.makeQualified(path).toString()


def escape_glob(location: str) -> str:
    """Escape glob metacharacters so that Spark's readers treat the path literally."""
    return _GLOB_CHAR_PATTERN.sub(r"\\\g<0>", location)


def glob_paths(spark: SparkSession, location: str, pattern: str) -> list[str]:
    """Return the paths under ``location`` that match a glob pattern."""
    filesystem, path = _resolve_hadoop_path(spark, f"{escape_glob(location)}/{pattern}")
    return [status.getPath().toString() for status in filesystem.globStatus(path) or ()]


def exists(spark: SparkSession, location: str) -> bool:
    """Return whether a file or folder exists."""
    filesystem, path = _resolve_hadoop_path(spark, location)
    return filesystem.exists(path)


def is_non_empty_file(spark: SparkSession, location: str) -> bool:
    """Return whether the location is a non-empty file."""
    filesystem, path = _resolve_hadoop_path(spark, location)
    return filesystem.isFile(path) and filesystem.getFileStatus(path).getLen() > 0


def list_input_files(df: DataFrame) -> DataFrame:
    """Return ``df.inputFiles()``, including empty files, as a ``value`` column without a round trip through Python."""
    spark = df.sparkSession
    paths = spark._jvm.scala.collection.immutable.ArraySeq.unsafeWrapArray(
        df._jdf.inputFiles()
    )
    string_encoder = spark._jvm.org.apache.spark.sql.Encoders.STRING()
    # Use an RDD: a local relation would embed the paths in every plan, and the optimizer would process them on the driver.
    paths_rdd = spark._jsparkSession.createDataset(paths, string_encoder).rdd()
    return DataFrame(
        spark._jsparkSession.createDataset(paths_rdd, string_encoder).toDF(), spark
    )


def hidden_files(
    spark: SparkSession, location: str, subfolder_glob: str | None, name_glob: str
) -> list[str]:
    """List the files that start with ``_`` or ``.`` and match ``name_glob``, in a folder or its matching subfolders."""
    if name_glob[0] not in "*?[{_.":
        return []
    hadoop, (filesystem, folders) = (
        spark._jvm.org.apache.hadoop.fs,
        _resolve_hadoop_path(spark, location),
    )
    if subfolder_glob:
        folders = hadoop.FileUtil.stat2Paths(
            filesystem.listStatus(folders, hadoop.GlobFilter(subfolder_glob))
        )
    name_filter = hadoop.GlobFilter(name_glob)
    statuses = filesystem.listStatus(folders, hadoop.GlobFilter("[_.]*"))
    return [
        status.getPath().toString()
        for status in statuses
        if status.isFile() and name_filter.accept(status.getPath())
    ]


def copy_file(spark: SparkSession, source: str, target: str) -> None:
    """Copy a file to a new location."""
    hadoop_conf = spark.sparkContext._jsc.hadoopConfiguration()
    spark._jvm.org.apache.hadoop.fs.FileUtil.copy(
        *_resolve_hadoop_path(spark, source),
        *_resolve_hadoop_path(spark, target),
        False,
        hadoop_conf,
    )


def _resolve_hadoop_path(spark: SparkSession, location: str):
    path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(location)
    return path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), path
