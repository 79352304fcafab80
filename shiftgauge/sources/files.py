"""File operations missing from the DataFrame API, for any Hadoop-compatible file system."""

import posixpath
import uuid
from collections.abc import Callable, Iterable
from itertools import accumulate

from pyspark.sql import SparkSession

from shiftgauge.session import get_checkpoint_dir

# By default, a file stream ignores files more than a week older than the newest file.
UNLIMITED_FILE_AGE_OPTIONS = {"maxFileAge": "36500d"}


def _resolve_hadoop_path(spark: SparkSession, path: str):
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def build_glob_alternation(values: Iterable) -> str:
    """Build a glob pattern that matches any of the values."""
    return "{" + ",".join(str(value) for value in values) + "}"


def exists(spark: SparkSession, pattern: str) -> bool:
    """Return whether any file or directory matches the glob."""
    return count_glob_matches(spark, pattern) > 0


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified URI as Spark resolves it, for use by other libraries."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    return file_system.makeQualified(hadoop_path).toUri().toASCIIString()


def is_file(spark: SparkSession, path: str) -> bool:
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    return file_system.isFile(hadoop_path)


def size_in_bytes(spark: SparkSession, path: str) -> int:
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    return file_system.getContentSummary(hadoop_path).getLength()


def glob_paths(spark: SparkSession, pattern: str) -> list[str]:
    """List the files and directories that match the glob."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, pattern)
    return [
        status.getPath().toString()
        for status in file_system.globStatus(hadoop_path) or ()
    ]


def count_glob_matches(spark: SparkSession, pattern: str) -> int:
    file_system, hadoop_path = _resolve_hadoop_path(spark, pattern)
    return len(file_system.globStatus(hadoop_path) or ())


def is_within_size_limit(spark: SparkSession, pattern: str, max_bytes: int) -> bool:
    """Return whether the total size of the files matching the glob is at most `max_bytes`."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, pattern)
    sizes = (status.getLen() for status in file_system.globStatus(hadoop_path) or ())
    return all(total <= max_bytes for total in accumulate(sizes))


def find_uncommitted_partitions(spark: SparkSession, table_path: str) -> list[str]:
    """Return the staging paths of partitions left missing by an interrupted overwrite.

    Spark stages all new partitions, then deletes each old one and moves its replacement in. If the
    application crashes between the delete and the move, the complete partition remains in staging.
    """
    file_system, marker_glob = _resolve_hadoop_path(
        spark, f"{table_path}/.spark-staging-*/_SUCCESS"
    )
    success_markers = file_system.globStatus(marker_glob) or ()
    latest_paths = {}
    for marker in sorted(
        success_markers, key=lambda status: status.getModificationTime()
    ):
        for staged_path in glob_paths(spark, f"{marker.getPath().getParent()}/*=*"):
            latest_paths[posixpath.basename(staged_path)] = staged_path
    return [
        path
        for name, path in latest_paths.items()
        if not exists(spark, f"{table_path}/{name}")
    ]


def recover_uncommitted_partitions(spark: SparkSession, table_path: str) -> None:
    """Move the partitions found by `find_uncommitted_partitions` into the table directory."""
    for staged_path in find_uncommitted_partitions(spark, table_path):
        file_system, target_path = _resolve_hadoop_path(
            spark, f"{table_path}/{posixpath.basename(staged_path)}"
        )
        file_system.rename(_resolve_hadoop_path(spark, staged_path)[1], target_path)


def write_once(
    spark: SparkSession, output_dir: str, write: Callable[[str], None]
) -> str:
    """Return the path of a completed output in `output_dir`, calling `write(path)` if none exists.

    Each attempt writes to a unique path and adds a completion marker only on success, so partial
    output is never used and does not block a retry.
    """
    completion_markers = glob_paths(spark, f"{output_dir}/*.complete")
    if completion_markers:
        return completion_markers[0].removesuffix(".complete")
    path = f"{output_dir}/{uuid.uuid4().hex}"
    write(path)
    file_system, marker = _resolve_hadoop_path(spark, f"{path}.complete")
    file_system.createNewFile(marker)
    return path


def create_temp_dir(spark: SparkSession) -> str:
    """Create a temporary directory under the shared checkpoint directory, deleted on exit."""
    path = f"{get_checkpoint_dir(spark).rstrip('/')}/shiftgauge-{uuid.uuid4().hex}"
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    file_system.mkdirs(hadoop_path)
    file_system.deleteOnExit(hadoop_path)
    return path
