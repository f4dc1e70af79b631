"""Shared file system helpers and reliable checkpoints that survive executor loss."""

import re
import tempfile
import uuid
from collections.abc import Iterable, Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from functools import lru_cache

from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_SETTING = "spark.checkpoint.dir"


@dataclass(frozen=True)
class Folder:
    """A path on any Hadoop-compatible file system that the session can access."""

    spark: SparkSession
    path: str

    def __truediv__(self, name: str) -> "Folder":
        return Folder(self.spark, f"{self.path.rstrip('/')}/{name}")

    def exists(self) -> bool:
        fs, path = self._resolve()
        return fs.exists(path)

    def create(self) -> "Folder":
        fs, path = self._resolve()
        fs.mkdirs(path)
        return self

    def touch(self) -> None:
        """Create an empty file at this path."""
        fs, path = self._resolve()
        fs.createNewFile(path)

    def temporary_child(self, prefix: str) -> "Folder":
        """Create a temporary subfolder that is deleted when the application exits."""
        child = (self / f"{prefix}-{uuid.uuid4().hex}").create()
        fs, path = child._resolve()
        fs.deleteOnExit(path)
        return child

    def uri(self) -> str:
        """Return the fully qualified path, including the scheme, as Spark reports it."""
        fs, path = self._resolve()
        return fs.makeQualified(path).toString()

    def names(self) -> list[str]:
        """Return the sorted names of direct children, or an empty list if the folder is missing."""
        fs, path = self._resolve()
        if not fs.exists(path):
            return []
        return sorted(status.getPath().getName() for status in fs.listStatus(path))

    def has_entries(self) -> bool:
        fs, path = self._resolve()
        return fs.exists(path) and fs.listStatusIterator(path).hasNext()

    def move_to(self, target: "Folder") -> None:
        """Rename the folder to ``target``, which must not exist yet."""
        fs, path = self._resolve()
        _, target_path = target._resolve()
        if fs.exists(target_path):
            raise FileExistsError(target.path)
        fs.mkdirs(target_path.getParent())
        if not fs.rename(path, target_path):
            raise OSError(f"could not move {self.path} to {target.path}")

    def _resolve(self):
        path_class, hadoop_conf = _get_hadoop_handles(self.spark)
        path = path_class(self.path)
        return path.getFileSystem(hadoop_conf), path


@lru_cache(maxsize=1)
def _get_hadoop_handles(spark: SparkSession):
    return (
        getattr(spark._jvm, "org.apache.hadoop.fs.Path"),
        spark._jsc.hadoopConfiguration(),
    )


def shared_root(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``. Only a local session may leave it unset."""
    sc = spark.sparkContext
    checkpoint_dir = spark.conf.get(CHECKPOINT_SETTING, None) or sc.getCheckpointDir()
    if checkpoint_dir:
        return checkpoint_dir
    if not re.fullmatch(r"local(\[.*\])?", sc.master):
        raise RuntimeError(
            f"set {CHECKPOINT_SETTING} to a folder that every executor can reach"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="care-trends-"))
    return sc.getCheckpointDir()


def create_temp_folder(spark: SparkSession) -> Folder:
    """Create an empty folder in shared storage that is deleted when the application exits."""
    return Folder(spark, shared_root(spark)).temporary_child("care-trends")


@contextmanager
def passing_folder(spark: SparkSession) -> Iterator[Folder]:
    """Yield an empty temporary folder in shared storage and delete it when the block exits."""
    folder = create_temp_folder(spark)
    try:
        yield folder
    finally:
        fs, path = folder._resolve()
        fs.delete(path, True)


class ChunkedFolder:
    """A temporary folder in shared storage whose numbered chunks can be deleted individually."""

    def __init__(self, spark: SparkSession):
        self._folder = create_temp_folder(spark)

    def drop(self, chunk_ids: Iterable[int]) -> None:
        for chunk_id in chunk_ids:
            fs, path = (self._folder / f"portion={chunk_id:d}")._resolve()
            fs.delete(path, True)

    def close(self) -> None:
        fs, path = self._folder._resolve()
        fs.delete(path, True)


def resolve_output_folder(spark: SparkSession, path: str | None) -> Folder:
    """Return the folder at ``path``, or a new temporary folder if no path is given."""
    return Folder(spark, path) if path else create_temp_folder(spark)


def checkpoint(df: DataFrame) -> DataFrame:
    """Materialise ``df`` in shared storage and truncate its lineage."""
    spark = df.sparkSession
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(shared_root(spark))
    return df.checkpoint()
