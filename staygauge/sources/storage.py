"""Utilities for small files and directory listings on any Hadoop-compatible file system configured on the cluster."""

import itertools
import json
import math
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession


def _resolve_path(spark: SparkSession, path: str):
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    file_system = hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration())
    return file_system, hadoop_path


def _resolve_document_path(spark: SparkSession, path: str):
    """Like ``_resolve_path``, but bypass local checksum files, which would reject a manually edited document."""
    file_system, hadoop_path = _resolve_path(spark, path)
    return (
        file_system.getRawFileSystem()
        if file_system.getScheme() == "file"
        else file_system
    ), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    file_system, hadoop_path = _resolve_path(spark, path)
    return file_system.exists(hadoop_path)


def matches(spark: SparkSession, pattern: str) -> bool:
    """Return whether the glob pattern matches any path."""
    file_system, hadoop_path = _resolve_path(spark, pattern)
    return bool(file_system.globStatus(hadoop_path))


def glob(spark: SparkSession, pattern: str) -> list[str]:
    file_system, hadoop_path = _resolve_path(spark, pattern)
    return [
        status.getPath().toString()
        for status in file_system.globStatus(hadoop_path) or []
    ]


def total_size(spark: SparkSession, pattern: str) -> int | None:
    """Return the total size in bytes of all paths matching the glob pattern, or None if nothing matches."""
    file_system, hadoop_path = _resolve_path(spark, pattern)
    statuses = file_system.globStatus(hadoop_path)
    return (
        sum(
            file_system.getContentSummary(status.getPath()).getLength()
            for status in statuses
        )
        if statuses
        else None
    )


def list_names(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted entry names in a folder, or an empty list if the folder does not exist."""
    file_system, hadoop_path = _resolve_path(spark, folder)
    if not file_system.exists(hadoop_path):
        return []
    return sorted(
        status.getPath().getName() for status in file_system.listStatus(hadoop_path)
    )


def require_empty_paths(spark: SparkSession, *paths: str) -> None:
    """Raise ``FileExistsError`` if any path is a file or a non-empty folder."""
    for path in paths:
        if list_names(spark, path):
            raise FileExistsError(
                f"{path} exists already; choose another output path, or remove it first"
            )


def next_versioned_paths(spark: SparkSession, folder: str, *names: str) -> list[str]:
    """Return the next unused versioned output paths in a folder: first ``a.csv``, then ``a-2.csv``, and so on."""
    existing = set(list_names(spark, folder))
    versioned = (
        [name.replace(".", f"-{version}.", 1) for name in names]
        for version in itertools.count(2)
    )
    return [
        f"{folder}/{name}"
        for name in next(
            filter(existing.isdisjoint, itertools.chain([names], versioned))
        )
    ]


def make_folder(spark: SparkSession, path: str, remove_on_exit: bool = False) -> None:
    """Create a folder if it is missing. Only a newly created folder can be marked for deletion on application exit."""
    file_system, hadoop_path = _resolve_path(spark, path)
    if file_system.exists(hadoop_path):
        return
    file_system.mkdirs(hadoop_path)
    if remove_on_exit:
        file_system.deleteOnExit(hadoop_path)


@contextmanager
def temporary_folder(spark: SparkSession, prefix: str) -> Iterator[str]:
    """Create a folder named ``prefix`` plus a random suffix, and delete it when the context exits."""
    path = f"{prefix}-{uuid.uuid4().hex}"
    file_system, hadoop_path = _resolve_path(spark, path)
    file_system.mkdirs(hadoop_path)
    try:
        yield path
    finally:
        file_system.delete(hadoop_path, True)


def move(spark: SparkSession, source: str, target: str) -> None:
    file_system, hadoop_path = _resolve_path(spark, source)
    if not file_system.rename(hadoop_path, _resolve_path(spark, target)[1]):
        raise OSError(f"Could not move {source} to {target}")


def _json_safe(value):
    """Recursively replace NaN with None and infinities with strings, since JSON supports neither."""
    if isinstance(value, dict):
        return {key: _json_safe(item) for key, item in value.items()}
    if isinstance(value, (list, tuple)):
        return [_json_safe(element) for element in value]
    if isinstance(value, float) and not math.isfinite(value):
        return None if math.isnan(value) else ("Infinity" if value > 0 else "-Infinity")
    return value


def write_json(spark: SparkSession, path: str, document: dict) -> None:
    """Write a small JSON document, such as a summary or model metrics. Fail if the path already exists."""
    require_empty_paths(spark, path)
    text = json.dumps(_json_safe(document), indent=2, ensure_ascii=False) + "\n"
    file_system, hadoop_path = _resolve_document_path(spark, path)
    stream = file_system.create(hadoop_path, False)
    try:
        stream.write(text.encode("utf-8"))
    finally:
        stream.close()


def read_json(
    spark: SparkSession, path: str, description: str = "JSON document"
) -> dict:
    """Read a small JSON document. ``description`` is used in the error message if the file does not exist."""
    file_system, hadoop_path = _resolve_document_path(spark, path)
    if not file_system.exists(hadoop_path):
        raise FileNotFoundError(f"No {description} at {path}")
    stream = file_system.open(hadoop_path)
    try:
        return json.loads(bytes(stream.readAllBytes()).decode("utf-8"))
    finally:
        stream.close()
