"""File system helpers that use the session's Hadoop configuration, so they support any location Spark can read."""

import posixpath

from pyspark.sql import SparkSession

SUCCESS_MARKER = "_SUCCESS"


def join_path(folder: str, *parts: str) -> str:
    """Join path components onto a folder path."""
    return posixpath.join(folder, *parts)


def resolve_hadoop_path(spark: SparkSession, path: str):
    """Return the Hadoop `FileSystem` and `Path` objects for a path."""
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(str(path))
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or folder exists at the path."""
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    return fs.exists(hadoop_path)


def list_names(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted names of a folder's non-hidden entries, or an empty list if the folder does not exist."""
    fs, hadoop_path = resolve_hadoop_path(spark, folder)
    if not fs.exists(hadoop_path):
        return []
    names = (status.getPath().getName() for status in fs.listStatus(hadoop_path))
    return sorted(name for name in names if not name.startswith(("_", ".")))


def check_safe_to_overwrite(spark: SparkSession, location: str) -> None:
    """Raise if the location holds anything but a previous table's files, to guard against mistyped output paths."""
    unexpected = [
        name for name in list_names(spark, location) if not name.startswith("part-")
    ]
    if unexpected:
        raise FileExistsError(
            f"{location} is not an earlier output and will not be replaced: it holds {unexpected[0]}"
        )


def is_folder(spark: SparkSession, path: str) -> bool:
    """Return whether the path is a folder. The path must exist."""
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    return fs.getFileStatus(hadoop_path).isDirectory()


def size_in_bytes(spark: SparkSession, path: str) -> int:
    """Return the size of a file in bytes."""
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    return fs.getFileStatus(hadoop_path).getLen()


def get_path_signature(spark: SparkSession, path: str) -> str:
    """Return a signature for detecting rewrites of a file or folder: full path, mtime, file count and size."""
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    status = fs.getFileStatus(hadoop_path)
    summary = fs.getContentSummary(hadoop_path)
    return f"{status.getPath()} {status.getModificationTime()} {summary.getFileCount()} {summary.getLength()}"


def mark_complete(spark: SparkSession, folder: str) -> None:
    """Create the `_SUCCESS` marker, which tells readers that the folder is fully written."""
    fs, marker_path = resolve_hadoop_path(spark, join_path(folder, SUCCESS_MARKER))
    fs.createNewFile(marker_path)


def is_complete(spark: SparkSession, folder: str) -> bool:
    """Return whether the folder has a `_SUCCESS` marker."""
    return exists(spark, join_path(folder, SUCCESS_MARKER))
