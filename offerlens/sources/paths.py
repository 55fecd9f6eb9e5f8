"""File and directory utilities for any Hadoop-compatible file system."""

from pyspark.sql import SparkSession


def resolve_path(spark: SparkSession, location: str):
    """Return the Hadoop ``FileSystem`` and ``Path`` objects for a location."""
    path = spark._jvm.org.apache.hadoop.fs.Path(location)
    return path.getFileSystem(spark._jsc.hadoopConfiguration()), path


def exists(spark: SparkSession, location: str) -> bool:
    """Return whether a file or directory exists."""
    file_system, path = resolve_path(spark, location)
    return file_system.exists(path)


def is_file(spark: SparkSession, location: str) -> bool:
    """Return whether the location is a file."""
    file_system, path = resolve_path(spark, location)
    return file_system.isFile(path)


def list_folder(spark: SparkSession, folder: str) -> list[str]:
    """Return the entry names in a directory, or an empty list if it does not exist."""
    file_system, path = resolve_path(spark, folder)
    if not file_system.exists(path):
        return []
    # Concatenate the paths in the JVM, because fetching thousands of them individually over Py4J takes seconds.
    child_paths = spark._jvm.org.apache.hadoop.fs.FileUtil.stat2Paths(
        file_system.listStatus(path)
    )
    joined_paths = spark._jvm.scala.Predef.genericWrapArray(child_paths).mkString("\0")
    return [child.rpartition("/")[2] for child in joined_paths.split("\0") if child]


def write_file(spark: SparkSession, location: str, content: bytes) -> None:
    """Write a small file. Fails if it already exists."""
    file_system, path = resolve_path(spark, location)
    stream = file_system.create(path, False)
    try:
        stream.write(content)
    finally:
        stream.close()


def rename(spark: SparkSession, location: str, new_location: str) -> None:
    """Rename a file. Raises ``OSError`` if the destination exists or the rename fails."""
    file_system, path = resolve_path(spark, location)
    _, new_path = resolve_path(spark, new_location)
    if file_system.exists(new_path) or not file_system.rename(path, new_path):
        raise OSError(f"Can't rename {location} to {new_location}.")
