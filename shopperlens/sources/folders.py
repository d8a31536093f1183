"""File system helpers built on the Hadoop FileSystem API, supporting local, HDFS and object store paths."""

import atexit
import shutil
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from py4j.java_gateway import JavaObject
from pyspark.sql import SparkSession


def get_filesystem_and_path(
    spark: SparkSession, path: str
) -> tuple[JavaObject, JavaObject]:
    """Return the Hadoop `FileSystem` and `Path` objects for a path."""
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists."""
    fs, hadoop_path = get_filesystem_and_path(spark, path)
    return fs.exists(hadoop_path)


def glob_paths(spark: SparkSession, pattern: str) -> list[str]:
    """Return the paths that match a glob pattern."""
    fs, hadoop_path = get_filesystem_and_path(spark, pattern)
    return [status.getPath().toString() for status in fs.globStatus(hadoop_path) or []]


def touch(spark: SparkSession, path: str) -> None:
    """Create an empty file and its parent directories if the file does not exist."""
    fs, hadoop_path = get_filesystem_and_path(spark, path)
    fs.createNewFile(hadoop_path)


def move(spark: SparkSession, source: str, target: str) -> None:
    """Move a file or directory. The target must not already exist."""
    (fs, src_path), (_, dst_path) = get_filesystem_and_path(
        spark, source
    ), get_filesystem_and_path(spark, target)
    fs.mkdirs(dst_path.getParent())
    if fs.exists(dst_path) or not fs.rename(src_path, dst_path):
        raise OSError(f"Could not move {source} to {target}")


def get_shared_folder(spark: SparkSession) -> str:
    """This application's folder under `spark.checkpoint.dir`, which every executor can reach.

    Only a local session may leave the setting out; it then gets a temporary folder until Python exits.
    """
    sc = spark.sparkContext
    if sc.getCheckpointDir() is None:
        checkpoint_dir = spark.conf.get("spark.checkpoint.dir", None)
        if not checkpoint_dir and not sc.master.startswith("local"):
            raise RuntimeError(
                "Set spark.checkpoint.dir to a folder that all executors share."
            )
        sc.setCheckpointDir(checkpoint_dir or _create_temp_dir())
    return sc.getCheckpointDir()


def new_temp_path(spark: SparkSession, label: str) -> str:
    """Return a unique path in the shared directory."""
    return f"{get_shared_folder(spark)}/{label}-{uuid.uuid4().hex}"


@contextmanager
def scratch(spark: SparkSession, label: str) -> Iterator[str]:
    """Yield a temporary path in the shared directory for intermediate files, and delete it on exit."""
    path = new_temp_path(spark, label)
    try:
        yield path
    finally:
        fs, hadoop_path = get_filesystem_and_path(spark, path)
        fs.delete(hadoop_path, True)


def _create_temp_dir() -> str:
    temp_dir = tempfile.mkdtemp(prefix="shopperlens-")
    atexit.register(shutil.rmtree, temp_dir, ignore_errors=True)
    return temp_dir
