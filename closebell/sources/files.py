"""List, read and write individual files by name on the executors.

Spark's file sources skip empty files and names that start with a dot or an underscore, and its writers generate their
own file names, so this module uses Arrow's file systems instead. Each ``file_path`` is relative to the folder root.
"""

import errno
import hashlib
import uuid
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass

import pyarrow as pa
from pyarrow import fs as arrow_fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from closebell.session import materialize, get_partition_count
from closebell.sources.folders import resolve_arrow_path, qualified_uri
from closebell.sources.schemas import arrow_schema

CHUNK_BYTES = 8 << 20

# Error codes that indicate an invalid path rather than a disk space, permission or connectivity problem.
_INVALID_PATH_ERRNOS = {
    errno.ENAMETOOLONG,
    errno.ENOTDIR,
    errno.EISDIR,
    errno.EEXIST,
    errno.EINVAL,
    errno.EILSEQ,
}


@dataclass(frozen=True)
class Folder:
    """A directory tree accessible to all executors."""

    file_system: arrow_fs.FileSystem
    root: str

    @classmethod
    def at(cls, spark: SparkSession, location: str) -> "Folder":
        """Create a ``Folder``, resolving ``location`` the same way Spark does."""
        return cls(*resolve_arrow_path(qualified_uri(spark, location)))

    def contents(
        self, files: DataFrame, extra_columns: Sequence[str] = ()
    ) -> DataFrame:
        """Read only the given files, returning ``file_path``, ``file_bytes`` and the string-typed ``extra_columns``."""

        def read_file(file_path: str, **extra_values: str) -> list[dict]:
            return [
                {
                    "file_path": file_path,
                    "file_bytes": self.read(file_path),
                    **extra_values,
                }
            ]

        schema = ", ".join(
            [
                "file_path string, file_bytes binary",
                *(f"{name} string" for name in extra_columns),
            ]
        )
        return flat_map_files(
            files.select("file_path", *extra_columns), read_file, schema
        )

    def hashes(self, files: DataFrame) -> DataFrame:
        """Hash the given files in chunks and return their ``file_path``, ``md5`` and ``size_bytes``."""

        def hash_file(file_path: str) -> list[dict]:
            digest = hashlib.md5(usedforsecurity=False)
            with self.file_system.open_input_file(self._inside(file_path)) as file:
                while chunk := file.read(min(CHUNK_BYTES, file.size())):
                    digest.update(chunk)
                return [
                    {
                        "file_path": file_path,
                        "md5": digest.hexdigest(),
                        "size_bytes": file.tell(),
                    }
                ]

        return flat_map_files(
            files.select("file_path"),
            hash_file,
            "file_path string, md5 string, size_bytes bigint",
        )

    def holds(self, file_path: str) -> bool:
        """Return whether a file exists at ``file_path``."""
        return self.file_system.get_file_info(self._inside(file_path)).is_file

    def read(self, file_path: str) -> bytes:
        """Read a file's contents."""
        with self.file_system.open_input_file(self._inside(file_path)) as file:
            return file.read()

    def write(self, file_path: str, content: bytes) -> None:
        """Write a file atomically via a temporary file, so a task that fails mid-write leaves the target unchanged."""
        target_path = self._inside(file_path)
        temp_path = f"{self.root}/.drafts/{uuid.uuid4().hex}"
        for path in (target_path, temp_path):
            self.file_system.create_dir(path.rpartition("/")[0])
        with self.file_system.open_output_stream(temp_path) as file:
            file.write(content)
        try:
            self.file_system.move(temp_path, target_path)
        except OSError:
            self.file_system.delete_file(temp_path)
            raise

    def _inside(self, file_path: str) -> str:
        if {"", ".", ".."} & set(file_path.split("/")) or "\0" in file_path:
            raise OSError(
                errno.EINVAL, f"{file_path!r} does not name a file inside {self.root}"
            )
        return f"{self.root}/{file_path}"


def list_files_recursive(
    spark: SparkSession, folder: Folder, output_dir: str | None = None
) -> DataFrame:
    """Recursively list the ``file_path`` of every file. Directories at the same depth are listed in parallel.

    The listing is materialized under ``output_dir``, or the shared directory by default.
    """

    def list_entries(file_path: str) -> list[dict]:
        entries = folder.file_system.get_file_info(
            arrow_fs.FileSelector(f"{folder.root}/{file_path}".rstrip("/"))
        )
        return [
            {"file_path": entry.path[len(folder.root) + 1 :], "kind": entry.type.name}
            for entry in entries
        ]

    pending_dirs = spark.range(1).select(F.lit("").alias("file_path"))
    files = pending_dirs.filter("false")
    while not pending_dirs.isEmpty():
        listing = materialize(
            flat_map_files(pending_dirs, list_entries, "file_path string, kind string"),
            output_dir,
        )
        files = files.union(listing.filter("kind = 'File'").select("file_path"))
        pending_dirs = listing.filter("kind = 'Directory'").select("file_path")
    return files


def is_invalid_path_error(error: OSError) -> bool:
    """Return whether a read or write failed because of an invalid path."""
    return error.errno in _INVALID_PATH_ERRNOS


def flat_map_files(
    files: DataFrame, func: Callable[..., list[dict]], schema: str
) -> DataFrame:
    """Repartition by ``file_path`` and flat-map ``func`` over the rows, passing their columns as keyword arguments."""
    output_schema = arrow_schema(schema)

    def process_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_struct_array():
                yield pa.RecordBatch.from_pylist(func(**row.as_py()), output_schema)

    return files.repartition(
        get_partition_count(files.sparkSession), "file_path"
    ).mapInArrow(process_batches, schema)
