"""File and directory operations for any Hadoop-compatible file system."""

from __future__ import annotations

from collections.abc import Iterable
from urllib.parse import urlsplit

from py4j.java_gateway import JavaObject, is_instance_of
from pyspark.sql import SparkSession


def join_path(base: str, *parts: str) -> str:
    """Join path segments with a single slash, ignoring any trailing slash on ``base``."""
    return "/".join([str(base).rstrip("/"), *parts])


def hadoop_path(spark: SparkSession, path: str) -> tuple[JavaObject, JavaObject]:
    """Return the Hadoop ``FileSystem`` and ``Path`` objects for ``path``."""
    jvm_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return jvm_path.getFileSystem(spark._jsc.hadoopConfiguration()), jvm_path


def absolute_path(spark: SparkSession, path: str) -> str:
    """Fully qualify ``path``. The catalog would otherwise resolve a relative path against the database location."""
    fs, jvm_path = hadoop_path(spark, path)
    return fs.makeQualified(jvm_path).toString()


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists at ``path``."""
    fs, jvm_path = hadoop_path(spark, path)
    return fs.exists(jvm_path)


def is_within(spark: SparkSession, files: Iterable[str], directory: str) -> bool:
    """Return whether any of ``files`` (URIs from ``DataFrame.inputFiles``) equals or is under ``directory``."""
    fs, jvm_path = hadoop_path(spark, directory)
    base_uri = urlsplit(fs.makeQualified(jvm_path).toUri().toString())
    prefix = base_uri.path.rstrip("/") + "/"
    return any(
        uri.netloc == base_uri.netloc and f"{uri.path}/".startswith(prefix)
        for uri in map(urlsplit, files)
    )


def child_names(spark: SparkSession, directory: str) -> list[str]:
    """Return the sorted entry names in ``directory``, or an empty list if it does not exist."""
    fs, jvm_path = hadoop_path(spark, directory)
    if not fs.exists(jvm_path):
        return []
    return sorted(status.getPath().getName() for status in fs.listStatus(jvm_path))


def rename(spark: SparkSession, source: str, target: str) -> None:
    """Rename a file or directory, raising ``OSError`` if ``target`` exists or the rename fails."""
    fs, jvm_path = hadoop_path(spark, target)
    if fs.exists(jvm_path) or not fs.rename(hadoop_path(spark, source)[1], jvm_path):
        raise OSError(f"{source} could not be renamed to {target}.")


def write_bytes(spark: SparkSession, path: str, content: bytes) -> None:
    """Write ``content`` to a single file, overwriting it if it exists."""
    fs, jvm_path = _raw_hadoop_path(spark, path)
    stream = fs.create(jvm_path, True)
    try:
        stream.write(content)
    finally:
        stream.close()


def write_text_file(spark: SparkSession, path: str, text: str) -> None:
    """Write a short string to a single UTF-8 file."""
    write_bytes(spark, path, text.encode())


def read_text_file(spark: SparkSession, path: str) -> str:
    """Read a file written by ``write_text_file``, returning an empty string if it does not exist."""
    fs, jvm_path = _raw_hadoop_path(spark, path)
    if not fs.exists(jvm_path):
        return ""
    stream = fs.open(jvm_path)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()


def _raw_hadoop_path(spark: SparkSession, path: str) -> tuple[JavaObject, JavaObject]:
    """Like ``hadoop_path``, but bypass the ``.crc`` checksums that make a manually edited local file unreadable."""
    fs, jvm_path = hadoop_path(spark, path)
    if is_instance_of(
        spark.sparkContext._gateway, fs, "org.apache.hadoop.fs.ChecksumFileSystem"
    ):
        return fs.getRawFileSystem(), jvm_path
    return fs, jvm_path
