"""Helpers for marker files and directory listings on any Hadoop-compatible file system."""

from __future__ import annotations

import uuid
from collections.abc import Iterable, Iterator
from contextlib import closing, contextmanager

from py4j.java_gateway import JavaObject
from pyspark.sql import SparkSession


def exists(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = _resolve_filesystem(spark, path)
    return fs.exists(hadoop_path)


def glob(spark: SparkSession, pattern: str) -> list[str]:
    fs, hadoop_path = _resolve_filesystem(spark, pattern)
    return sorted(
        status.getPath().toString() for status in fs.globStatus(hadoop_path) or []
    )


def create_directory(spark: SparkSession, path: str) -> None:
    fs, hadoop_path = _resolve_filesystem(spark, path)
    fs.mkdirs(hadoop_path)


def touch(spark: SparkSession, path: str) -> None:
    """Create an empty marker file. It has no content, so a partial write is impossible."""
    fs, hadoop_path = _resolve_filesystem(spark, path)
    fs.create(hadoop_path, True).close()


def write_lines(spark: SparkSession, path: str, lines: Iterable[str]) -> None:
    fs, hadoop_path = _resolve_filesystem(spark, path)
    with closing(fs.create(hadoop_path, True)) as stream:
        stream.write("".join(f"{line}\n" for line in lines).encode())


def read_lines(spark: SparkSession, path: str) -> list[str]:
    fs, hadoop_path = _resolve_filesystem(spark, path)
    with closing(fs.open(hadoop_path)) as stream:
        return bytes(stream.readAllBytes()).decode().split("\n")[:-1]


def move(spark: SparkSession, source: str, target: str) -> None:
    """Rename a file or directory to a path that does not exist yet."""
    fs, source_path = _resolve_filesystem(spark, source)
    target_path = _hadoop_path(spark, target)
    fs.mkdirs(target_path.getParent())
    if not fs.rename(source_path, target_path):
        raise OSError(f"could not move {source} to {target}")


def unique_path(parent: str, label: str) -> str:
    return f"{parent.rstrip('/')}/{label}-{uuid.uuid4().hex}"


@contextmanager
def owned_folder(spark: SparkSession, parent: str, label: str) -> Iterator[str]:
    """Create a uniquely named temporary directory and delete it when the block succeeds.

    On failure, the directory is kept for recovery or inspection.
    """
    temp_dir = unique_path(parent, label)
    fs, hadoop_path = _resolve_filesystem(spark, temp_dir)
    fs.mkdirs(hadoop_path)
    yield temp_dir
    fs.delete(hadoop_path, True)


def _resolve_filesystem(
    spark: SparkSession, path: str
) -> tuple[JavaObject, JavaObject]:
    """Return the Hadoop FileSystem and Path for a URI, using the session's storage credentials."""
    hadoop_path = _hadoop_path(spark, path)
    return (
        hadoop_path.getFileSystem(spark._jsparkSession.sessionState().newHadoopConf()),
        hadoop_path,
    )


def _hadoop_path(spark: SparkSession, path: str) -> JavaObject:
    return getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
