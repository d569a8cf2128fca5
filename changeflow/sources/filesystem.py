"""Hadoop FileSystem helpers for file operations that the DataFrame API does not provide."""

from py4j.java_gateway import JavaObject
from pyspark.sql import SparkSession


def exists(spark: SparkSession, location: str) -> bool:
    """Return whether a file or folder exists at the location."""
    fs, path = _get_filesystem_and_path(spark, location)
    return fs.exists(path)


def is_file(spark: SparkSession, location: str) -> bool:
    """Return whether the location is a single file."""
    fs, path = _get_filesystem_and_path(spark, location)
    return fs.isFile(path)


def qualify_path(spark: SparkSession, location: str) -> str:
    """Return a fully qualified URI, for readers unaware of Spark's default file system."""
    fs, path = _get_filesystem_and_path(spark, location)
    return fs.makeQualified(path).toUri().toASCIIString()


def size(spark: SparkSession, location: str) -> int:
    """Return the size in bytes of a file, or of all files under a folder."""
    fs, path = _get_filesystem_and_path(spark, location)
    return fs.getContentSummary(path).getLength()


def move(spark: SparkSession, source: str, target: str) -> None:
    """Move a folder to ``target``, which must not already exist."""
    fs, path = _get_filesystem_and_path(spark, source)
    if exists(spark, target) or not fs.rename(
        path, _get_filesystem_and_path(spark, target)[1]
    ):
        raise OSError(f"could not move {source} to {target}")


def make_folder(spark: SparkSession, location: str) -> None:
    """Create a folder and its parents if they do not exist."""
    fs, path = _get_filesystem_and_path(spark, location)
    fs.mkdirs(path)


def glob_paths(spark: SparkSession, pattern: str) -> list[str]:
    """Return the sorted paths that match a glob pattern."""
    fs, path = _get_filesystem_and_path(spark, pattern)
    paths = getattr(spark._jvm, "org.apache.hadoop.fs.FileUtil").stat2Paths(
        fs.globStatus(path)
    )
    # Join the paths into one string in the JVM to avoid a Py4J call per path.
    path_seq = getattr(
        spark._jvm, "scala.collection.immutable.ArraySeq"
    ).unsafeWrapArray(paths)
    return sorted(filter(None, path_seq.mkString("\0").split("\0"))) if path_seq else []


class OwnedFolder:
    """A new folder created by this application, and therefore safe for it to delete."""

    def __init__(self, spark: SparkSession, location: str):
        self.location = location
        self._system, self._path = _get_filesystem_and_path(spark, location)
        if self._system.exists(self._path):
            raise FileExistsError(location)
        self._system.mkdirs(self._path)

    def remove(self) -> None:
        """Delete the folder recursively."""
        self._system.delete(self._path, True)

    def remove_at_exit(self) -> None:
        """Delete the folder when the application exits."""
        self._system.deleteOnExit(self._path)


def _get_filesystem_and_path(
    spark: SparkSession, location: str
) -> tuple[JavaObject, JavaObject]:
    path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(location)
    return path.getFileSystem(spark._jsc.hadoopConfiguration()), path
