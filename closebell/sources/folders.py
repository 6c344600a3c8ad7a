"""File system helpers for any Hadoop-compatible storage. This is the only module that calls into the JVM directly."""

from contextlib import closing

from pyarrow import fs as arrow_fs
from pyspark.sql import SparkSession


def glob_paths(spark: SparkSession, pattern: str) -> list[str]:
    """Return the sorted paths that match a Hadoop glob pattern."""
    return _sorted_paths(
        spark, _file_system(spark, pattern).globStatus(_path(spark, pattern))
    )


def list_child_paths(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted paths of a folder's direct children, or an empty list if it does not exist."""
    if not path_exists(spark, folder):
        return []
    return _sorted_paths(
        spark, _file_system(spark, folder).listStatus(_path(spark, folder))
    )


def path_exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or folder exists at the path."""
    return _file_system(spark, path).exists(_path(spark, path))


def get_folder_size(spark: SparkSession, folder: str) -> int:
    """Return the total size in bytes of all files under a folder."""
    return (
        _file_system(spark, folder).getContentSummary(_path(spark, folder)).getLength()
    )


def make_folder(spark: SparkSession, folder: str) -> None:
    """Create a folder and its parents if they do not exist."""
    _file_system(spark, folder).mkdirs(_path(spark, folder))


def move_file_with_mtime(
    spark: SparkSession, source: str, target: str, mtime_ms: int
) -> None:
    """Set a file's modification time, then move it to ``target``, which must not exist yet."""
    file_system = _file_system(spark, source)
    file_system.setTimes(_path(spark, source), mtime_ms, -1)
    if not file_system.rename(_path(spark, source), _path(spark, target)):
        raise OSError(f"Could not move {source} to {target}")


def read_parquet_column_names(spark: SparkSession, uri: str) -> list[str]:
    """Read the column names from a Parquet file's footer without launching a Spark job."""
    path = _path(spark, _java_class(spark, "java.net.URI")(uri))
    reader_class = _java_class(spark, "org.apache.parquet.hadoop.ParquetFileReader")
    with closing(reader_class.open(spark._jsc.hadoopConfiguration(), path)) as reader:
        return [
            field.getName()
            for field in reader.getFileMetaData().getSchema().getFields().toArray()
        ]


def qualified_path(spark: SparkSession, path: str) -> str:
    """Return the absolute path, including its scheme."""
    return _file_system(spark, path).makeQualified(_path(spark, path)).toString()


def qualified_uri(spark: SparkSession, path: str) -> str:
    """Return the path as an absolute URI, including its scheme."""
    return (
        _file_system(spark, path)
        .makeQualified(_path(spark, path))
        .toUri()
        .toASCIIString()
    )


def resolve_arrow_path(uri: str) -> tuple[arrow_fs.FileSystem, str]:
    """Resolve a Hadoop URI to a PyArrow file system and a path within it."""
    return arrow_fs.FileSystem.from_uri(uri.replace("s3a://", "s3://", 1))


def _sorted_paths(spark: SparkSession, statuses) -> list[str]:
    """Return the sorted paths of a ``FileStatus`` array, fetched as one string because each Py4J call is slow."""
    if not statuses:
        return []
    paths = _java_class(spark, "org.apache.hadoop.fs.FileUtil").stat2Paths(statuses)
    return sorted(
        _java_class(spark, "scala.Predef")
        .genericWrapArray(paths)
        .mkString("\0")
        .split("\0")
    )


def _java_class(spark: SparkSession, name: str):
    return getattr(spark._jvm, name)


def _path(spark: SparkSession, path):
    return _java_class(spark, "org.apache.hadoop.fs.Path")(path)


def _file_system(spark: SparkSession, path: str):
    return _path(spark, path).getFileSystem(spark._jsc.hadoopConfiguration())
