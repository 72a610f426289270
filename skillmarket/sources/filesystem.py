"""Hadoop FileSystem operations that the DataFrame API lacks. They work on any path Spark can read."""

from collections.abc import Callable, Iterator

from pyspark.sql import SparkSession


def _get_fs_and_path(spark: SparkSession, path: str):
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or folder exists at ``path``."""
    filesystem, hadoop_path = _get_fs_and_path(spark, path)
    return filesystem.exists(hadoop_path)


def is_file(spark: SparkSession, path: str) -> bool:
    """Return whether ``path`` is an existing file."""
    filesystem, hadoop_path = _get_fs_and_path(spark, path)
    return (
        filesystem.exists(hadoop_path)
        and filesystem.getFileStatus(hadoop_path).isFile()
    )


def iter_file_sizes(spark: SparkSession, path: str) -> Iterator[int]:
    """Yield the size in bytes of a file, or of each file under a folder. Folders are listed lazily."""
    filesystem, hadoop_path = _get_fs_and_path(spark, path)
    files = filesystem.listFiles(hadoop_path, True)
    while files.hasNext():
        yield files.next().getLen()


def glob_paths(spark: SparkSession, pattern: str) -> list[str]:
    """Return the paths that match a glob pattern."""
    filesystem, hadoop_path = _get_fs_and_path(spark, pattern)
    return [
        status.getPath().toString()
        for status in filesystem.globStatus(hadoop_path) or ()
    ]


def touch(spark: SparkSession, path: str) -> None:
    """Create an empty file and any missing parent folders."""
    filesystem, hadoop_path = _get_fs_and_path(spark, path)
    filesystem.create(hadoop_path, False).close()


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return ``path`` as a fully qualified URI, with the scheme and authority Spark would use."""
    filesystem, hadoop_path = _get_fs_and_path(spark, path)
    return filesystem.makeQualified(hadoop_path).toUri().toASCIIString()


def make_temporary_folder(spark: SparkSession, path: str) -> Callable[[], object]:
    """Create a folder that is deleted on application exit, or when the returned cleanup callback is called.

    Raises ``FileExistsError`` if the path already exists.
    """
    filesystem, hadoop_path = _get_fs_and_path(spark, path)
    if filesystem.exists(hadoop_path):
        raise FileExistsError(path)
    filesystem.mkdirs(hadoop_path)
    filesystem.deleteOnExit(hadoop_path)
    return lambda: filesystem.delete(hadoop_path, True)
