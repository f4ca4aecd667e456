"""Helpers for small files and directory listings on any Hadoop-compatible file system."""

import json

from pyspark.sql import SparkSession


def resolve_hadoop_path(spark: SparkSession, path: str):
    """Return the Hadoop ``FileSystem`` and ``Path`` objects for a path."""
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists at the path."""
    file_system, hadoop_path = resolve_hadoop_path(spark, path)
    return file_system.exists(hadoop_path)


def get_size_bytes(spark: SparkSession, path: str) -> int | None:
    """Return the total size in bytes of a file or directory tree, or None if the path does not exist."""
    file_system, hadoop_path = resolve_hadoop_path(spark, path)
    return (
        file_system.getContentSummary(hadoop_path).getLength()
        if file_system.exists(hadoop_path)
        else None
    )


def list_dir(spark: SparkSession, directory: str) -> list[str]:
    """List the entry names in a directory, non-recursively. Return an empty list if it does not exist."""
    file_system, hadoop_path = resolve_hadoop_path(spark, directory)
    if not file_system.exists(hadoop_path):
        return []
    return [
        status.getPath().getName() for status in file_system.listStatus(hadoop_path)
    ]


def write_bytes(spark: SparkSession, path: str, content: bytes) -> None:
    """Write bytes to a single file."""
    file_system, hadoop_path = resolve_hadoop_path(spark, path)
    stream = file_system.create(hadoop_path)
    try:
        stream.write(content)
    finally:
        stream.close()


def write_json(spark: SparkSession, path: str, document: dict) -> None:
    """Write a JSON document to a single file."""
    write_bytes(
        spark, path, json.dumps(document, indent=2, ensure_ascii=False).encode()
    )


def read_json(spark: SparkSession, path: str) -> dict:
    """Read a JSON document from a single file."""
    file_system, hadoop_path = resolve_hadoop_path(spark, path)
    if not file_system.exists(hadoop_path):
        raise FileNotFoundError(path)
    stream = file_system.open(hadoop_path)
    try:
        return json.loads(bytes(stream.readAllBytes()))
    finally:
        stream.close()
