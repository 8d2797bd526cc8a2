"""List files and read or write small JSON metadata files on any Hadoop-compatible file system."""

import json
from contextlib import closing
from typing import Any, NamedTuple

from pyspark.sql import SparkSession


class FileInfo(NamedTuple):
    """File metadata. `name` is the path relative to the listed folder, and `modified` is in epoch milliseconds."""

    name: str
    size: int
    modified: int


def _resolve_hadoop_path(spark: SparkSession, path: str):
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    filesystem, hadoop_path = _resolve_hadoop_path(spark, path)
    return filesystem.exists(hadoop_path)


def get_folder_uri(spark: SparkSession, path: str) -> str:
    """Return the fully qualified, percent-encoded URI of a folder, or of a file's parent folder."""
    filesystem, hadoop_path = _resolve_hadoop_path(spark, path)
    status = filesystem.getFileStatus(hadoop_path)
    folder = status.getPath() if status.isDirectory() else status.getPath().getParent()
    return folder.toUri().toString().rstrip("/")


def list_files(spark: SparkSession, path: str) -> list[FileInfo]:
    """Recursively list the files at or under a path. Unlike Spark's listing, this includes hidden files, but it is slow."""
    filesystem, hadoop_path = _resolve_hadoop_path(spark, path)
    file_infos, pending = [], [("", hadoop_path)]
    while pending:
        prefix, folder = pending.pop()
        for entry in filesystem.listStatus(folder):
            child = entry.getPath()
            if entry.isDirectory():
                pending.append((f"{prefix}{child.getName()}/", child))
            else:
                file_infos.append(
                    FileInfo(
                        prefix + child.getName(),
                        entry.getLen(),
                        entry.getModificationTime(),
                    )
                )
    return sorted(file_infos)


def get_total_size(spark: SparkSession, path: str) -> int:
    """Return the total size in bytes of the files that `list_files` would list, in one file system call."""
    filesystem, hadoop_path = _resolve_hadoop_path(spark, path)
    return filesystem.getContentSummary(hadoop_path).getLength()


def get_small_file_settings(spark: SparkSession) -> dict[str, str]:
    """Return Spark settings tuned for reading many small files.

    By default, Spark starts one listing task per path and plans scans as if every file were at least 4 MiB.
    """
    return {
        "spark.sql.sources.parallelPartitionDiscovery.parallelism": str(
            2 * spark.sparkContext.defaultParallelism
        ),
        "spark.sql.files.openCostInBytes": "16k",
    }


def list_names(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted entry names in a folder, or an empty list if it does not exist."""
    filesystem, hadoop_path = _resolve_hadoop_path(spark, folder)
    if not filesystem.exists(hadoop_path):
        return []
    return sorted(
        entry.getPath().getName() for entry in filesystem.listStatus(hadoop_path)
    )


def write_json(spark: SparkSession, path: str, value: Any) -> None:
    """Write `value` to a new JSON file. Fails if the file already exists."""
    filesystem, hadoop_path = _resolve_hadoop_path(spark, path)
    with closing(filesystem.create(hadoop_path, False)) as stream:
        stream.write(json.dumps(value, indent=2).encode())


def read_json(spark: SparkSession, path: str) -> Any:
    filesystem, hadoop_path = _resolve_hadoop_path(spark, path)
    with closing(filesystem.open(hadoop_path)) as stream:
        return json.loads(bytes(stream.readAllBytes()))
