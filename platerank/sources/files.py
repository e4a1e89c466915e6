"""File system operations that the DataFrame API does not provide.

They use the Hadoop FileSystem API, so they work on any storage that Spark can read and write.
"""

from __future__ import annotations

import re
from contextlib import closing

from pyspark.sql import SparkSession


def _resolve_path(spark: SparkSession, path: str):
    # Dotted attribute access would make a JVM round trip for each package in the name.
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return (
        hadoop_path.getFileSystem(spark._jsparkSession.sessionState().newHadoopConf()),
        hadoop_path,
    )


def escape_glob(path: str) -> str:
    """Escape glob metacharacters so that ``path`` is matched literally."""
    return re.sub(r"([\\{}\[\]*?])", r"\\\1", path)


def qualified_uri(spark: SparkSession, path: str) -> str:
    """Return the fully qualified URI that Spark resolves ``path`` to, for use by other clients."""
    file_system, hadoop_path = _resolve_path(spark, path)
    return file_system.makeQualified(hadoop_path).toUri().toASCIIString()


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or folder exists at ``path``."""
    file_system, hadoop_path = _resolve_path(spark, path)
    return file_system.exists(hadoop_path)


def glob_paths(spark: SparkSession, folder: str, pattern: str) -> list[str]:
    """Return the sorted paths that match a glob pattern, relative to ``folder``."""
    file_system, hadoop_path = _resolve_path(spark, f"{escape_glob(folder)}/{pattern}")
    depth = pattern.count("/") + 1
    paths = (
        status.getPath().toString()
        for status in file_system.globStatus(hadoop_path) or ()
    )
    return sorted("/".join(path.split("/")[-depth:]) for path in paths)


def make_temporary_folder(spark: SparkSession, path: str) -> None:
    """Create a folder that is deleted when the application exits. Fail if it already exists."""
    file_system, hadoop_path = _resolve_path(spark, path)
    if file_system.exists(hadoop_path):
        raise FileExistsError(path)
    file_system.mkdirs(hadoop_path)
    file_system.deleteOnExit(hadoop_path)


def get_path_fingerprint(spark: SparkSession, path: str) -> list[int]:
    """Return file count, size and modification time for change detection, or [] if missing."""
    file_system, hadoop_path = _resolve_path(spark, path)
    if not file_system.exists(hadoop_path):
        return []
    summary = file_system.getContentSummary(hadoop_path)
    modified_at = file_system.getFileStatus(hadoop_path).getModificationTime()
    return [summary.getFileCount(), summary.getLength(), modified_at]


def read_text(spark: SparkSession, path: str) -> str:
    """Read a small text file into a string."""
    file_system, hadoop_path = _resolve_path(spark, path)
    with closing(file_system.open(hadoop_path)) as stream:
        return bytes(stream.readAllBytes()).decode()


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Write a small text file. Fail if it already exists."""
    file_system, hadoop_path = _resolve_path(spark, path)
    with closing(file_system.create(hadoop_path, False)) as stream:
        stream.write(text.encode())


def rename(spark: SparkSession, path: str, new_path: str) -> None:
    """Rename a folder. Fail if the target already exists."""
    (file_system, source), (_, target) = _resolve_path(spark, path), _resolve_path(
        spark, new_path
    )
    if file_system.exists(target) or not file_system.rename(source, target):
        raise OSError(f"Could not rename {path} to {new_path}.")


def touch(spark: SparkSession, path: str) -> None:
    """Create an empty file. Fail if it already exists."""
    file_system, hadoop_path = _resolve_path(spark, path)
    file_system.create(hadoop_path, False).close()
