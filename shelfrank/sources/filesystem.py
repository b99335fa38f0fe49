"""Path and small metadata file helpers for any Hadoop-compatible file system. Not used for table I/O."""

import posixpath
import uuid
from typing import Any

from pyspark.sql import SparkSession


def _resolve_hadoop_path(spark: SparkSession, path: str) -> tuple[Any, Any]:
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def count_glob_matches(spark: SparkSession, pattern: str) -> int:
    """Count the files and directories that match a glob pattern."""
    filesystem, hadoop_path = _resolve_hadoop_path(spark, pattern)
    return len(filesystem.globStatus(hadoop_path) or ())


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a path or glob pattern matches any file or directory."""
    return count_glob_matches(spark, path) > 0


def total_bytes(spark: SparkSession, pattern: str) -> int:
    """Return the total size in bytes of all files under the paths that match a glob pattern."""
    filesystem, hadoop_path = _resolve_hadoop_path(spark, pattern)
    matches = filesystem.globStatus(hadoop_path) or ()
    return sum(
        filesystem.getContentSummary(match.getPath()).getLength() for match in matches
    )


def largest_file_bytes(spark: SparkSession, folder: str) -> int:
    """Return the size in bytes of the largest file in ``folder`` (non-recursive)."""
    filesystem, hadoop_path = _resolve_hadoop_path(spark, folder)
    return max(
        (entry.getLen() for entry in filesystem.listStatus(hadoop_path)), default=0
    )


def move(spark: SparkSession, path: str, target: str) -> None:
    """Rename a file or directory within the same file system. ``target`` must not already exist."""
    (filesystem, source), (_, destination) = _resolve_hadoop_path(
        spark, path
    ), _resolve_hadoop_path(spark, target)
    filesystem.mkdirs(destination.getParent())
    if filesystem.exists(destination) or not filesystem.rename(source, destination):
        raise FileExistsError(f"{path} cannot take the place of {target}")


def check_overwrite_path(spark: SparkSession, path: str) -> str:
    """Return ``path`` if it does not exist or contains only Spark output files; otherwise raise ``FileExistsError``.

    Spark's overwrite mode deletes everything at the path. This check prevents a typo from deleting unrelated files.
    """
    filesystem, hadoop_path = _resolve_hadoop_path(spark, path)
    has_unrelated_files = count_glob_matches(spark, f"{path}/*") > count_glob_matches(
        spark, f"{path}/{{part-*,_*,.*.crc}}"
    )
    if has_unrelated_files or filesystem.isFile(hadoop_path):
        raise FileExistsError(
            f"{path} holds something other than a written table and will not be replaced"
        )
    return path


def remove_at_exit(spark: SparkSession, path: str) -> None:
    """Register a directory the caller just created for deletion when the application exits."""
    filesystem, hadoop_path = _resolve_hadoop_path(spark, path)
    filesystem.deleteOnExit(hadoop_path)


def read_text(spark: SparkSession, path: str) -> str:
    """Read a small UTF-8 file into a string."""
    filesystem, hadoop_path = _resolve_hadoop_path(spark, path)
    stream = filesystem.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()


def create_text(spark: SparkSession, path: str, text: str) -> None:
    """Atomically create a small UTF-8 file. An existing file is never overwritten."""
    temp_path = f"{posixpath.dirname(path)}/_draft-{uuid.uuid4().hex}"
    filesystem, hadoop_path = _resolve_hadoop_path(spark, temp_path)
    stream = filesystem.create(hadoop_path, False)
    try:
        stream.write(text.encode())
    finally:
        stream.close()
    move(spark, temp_path, path)
