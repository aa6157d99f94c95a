"""Path and small-file utilities for any Hadoop-compatible file system."""

from __future__ import annotations

from urllib.parse import unquote

from py4j.java_gateway import JavaObject
from pyspark.sql import SparkSession


def resolve_path(spark: SparkSession, path: str) -> tuple[JavaObject, JavaObject]:
    """Return the Hadoop `FileSystem` and fully qualified `Path` for `path`."""
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    fs = hadoop_path.getFileSystem(spark._jsparkSession.sessionState().newHadoopConf())
    return fs, fs.makeQualified(hadoop_path)


def is_within_folder(spark: SparkSession, path: str, directory: str) -> bool:
    """Check whether `path` or any of its glob matches is at or under `directory`, comparing fully qualified paths."""
    fs, pattern = resolve_path(spark, path)
    matches = [pattern, *(status.getPath() for status in fs.globStatus(pattern) or [])]
    prefix = resolve_path(spark, directory)[1].toString().rstrip("/") + "/"
    return any(f"{match.toString()}/".startswith(prefix) for match in matches)


def exists(spark: SparkSession, path: str) -> bool:
    """Check whether a file or directory exists at `path`."""
    fs, hadoop_path = resolve_path(spark, path)
    return fs.exists(hadoop_path)


def file_size(spark: SparkSession, uri: str) -> int:
    """Return the size in bytes of the file at `uri`."""
    fs, hadoop_path = resolve_path(spark, unquote(uri))
    return fs.getFileStatus(hadoop_path).getLen()


def read_file(spark: SparkSession, path: str) -> bytes:
    """Read the entire contents of a small file."""
    fs, hadoop_path = resolve_path(spark, path)
    stream = fs.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes())
    finally:
        stream.close()


def write_file(spark: SparkSession, path: str, content: bytes) -> str:
    """Write a small file and return its fully qualified path."""
    fs, hadoop_path = resolve_path(spark, path)
    stream = fs.create(hadoop_path, True)
    try:
        stream.write(content)
    finally:
        stream.close()
    return hadoop_path.toString()
