"""Directory listing and small-file I/O for any Hadoop-compatible file system."""

from collections.abc import Iterator
from contextlib import contextmanager
from itertools import compress
from uuid import uuid4

from py4j.java_gateway import JavaObject
from pyspark.sql import SparkSession


def _get_fs_and_path(spark: SparkSession, path: str) -> tuple[JavaObject, JavaObject]:
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.exists(hadoop_path)


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return ``path`` as a fully qualified URI, including the file system scheme."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.makeQualified(hadoop_path).toUri().toString()


def file_names(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted names of the files in ``folder`` (non-recursive)."""
    fs, hadoop_path = _get_fs_and_path(spark, folder)
    if not fs.exists(hadoop_path):
        raise FileNotFoundError(f"Folder not found: {folder}")
    statuses = fs.listStatus(hadoop_path)
    is_file = (
        "; isDirectory=false;" in status
        for status in _java_array_to_strings(spark, statuses)
    )
    return sorted(compress(_get_base_names(spark, statuses), is_file))


def list_entry_names(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted entry names in ``folder``, or an empty list if it does not exist."""
    fs, hadoop_path = _get_fs_and_path(spark, folder)
    return (
        sorted(_get_base_names(spark, fs.listStatus(hadoop_path)))
        if fs.exists(hadoop_path)
        else []
    )


def _get_base_names(spark: SparkSession, statuses: JavaObject) -> list[str]:
    paths = spark._jvm.org.apache.hadoop.fs.FileUtil.stat2Paths(statuses)
    return [path.rpartition("/")[2] for path in _java_array_to_strings(spark, paths)]


def _java_array_to_strings(spark: SparkSession, array: JavaObject) -> list[str]:
    """Convert a Java array to strings in bulk, avoiding per-element Py4J round trips."""
    joined = spark._jvm.scala.Predef.genericWrapArray(array).mkString("\0")
    return joined.split("\0") if joined else []


def size_in_bytes(spark: SparkSession, folder: str) -> int:
    fs, hadoop_path = _get_fs_and_path(spark, folder)
    return fs.getContentSummary(hadoop_path).getLength()


def create_temp_dir(spark: SparkSession, parent: str) -> str:
    """Create a temporary folder under ``parent`` that is deleted on application exit."""
    path = f"{parent}/scratch-{uuid4().hex}"
    fs, hadoop_path = _get_fs_and_path(spark, path)
    fs.mkdirs(hadoop_path)
    fs.deleteOnExit(hadoop_path)
    return path


@contextmanager
def temporary_folder(spark: SparkSession, parent: str) -> Iterator[str]:
    """Yield a unique path under ``parent`` without creating it, and delete it on context exit."""
    path = f"{parent}/temporary-{uuid4().hex}"
    try:
        yield path
    finally:
        fs, hadoop_path = _get_fs_and_path(spark, path)
        fs.delete(hadoop_path, True)


def write_bytes(spark: SparkSession, path: str, content: bytes) -> None:
    """Write ``content`` to a new file. Fails rather than overwriting an existing file."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    stream = fs.create(hadoop_path, False)
    try:
        stream.write(content)
    finally:
        stream.close()


def read_bytes(spark: SparkSession, path: str) -> bytes:
    fs, hadoop_path = _get_fs_and_path(spark, path)
    stream = fs.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes())
    finally:
        stream.close()
