"""Path and metadata file utilities for any Hadoop file system that Spark is configured for."""

import re
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType


def literal_path(path: str) -> str:
    """Escape glob characters so that Spark readers treat the path literally."""
    return re.sub(r"[\[\]{}*?\\]", r"\\\g<0>", path)


def read_parquet(
    spark: SparkSession, *paths: str, schema: StructType | str | None = None
) -> DataFrame:
    """Read Parquet paths without glob expansion. Passing a schema skips schema inference."""
    reader = spark.read if schema is None else spark.read.schema(schema)
    return reader.parquet(*map(literal_path, paths))


class HadoopPath:
    """A file or directory accessed through the session's Hadoop FileSystem API."""

    def __init__(self, spark: SparkSession, path: str):
        self._hadoop_path = spark._jvm.org.apache.hadoop.fs.Path
        self._path = self._hadoop_path(path)
        self._files = self._path.getFileSystem(spark._jsc.hadoopConfiguration())

    @property
    def uri(self) -> str:
        """The fully qualified URI, which resolves identically on every cluster node."""
        return self._files.makeQualified(self._path).toUri().toASCIIString()

    def exists(self) -> bool:
        return self._files.exists(self._path)

    def is_folder(self) -> bool:
        return self._files.isDirectory(self._path)

    def child_names(self) -> Iterator[str]:
        """Lazily yield child names in descending order, or nothing if the directory is missing."""
        pattern = self._hadoop_path(f"{literal_path(self._path.toString())}/*")
        sorted_statuses = self._files.globStatus(pattern) or []
        return (status.getPath().getName() for status in reversed(sorted_statuses))

    def read_text(self) -> str:
        stream = self._files.open(self._path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create_text(self, text: str) -> None:
        """Atomically create a UTF-8 file. Raise ``FileExistsError`` if it already exists."""
        temp_path = self._path.suffix(f".{uuid.uuid4().hex}.partial")
        stream = self._files.create(temp_path)
        try:
            stream.write(bytearray(text.encode()))
        finally:
            stream.close()
        if self.exists() or not self._files.rename(temp_path, self._path):
            raise FileExistsError(self._path.toString())

    def create_folder(self) -> None:
        self._files.mkdirs(self._path)

    def create_temporary_folder(self) -> None:
        """Create a new directory that is deleted recursively when Spark exits."""
        if self.exists():
            raise FileExistsError(self._path.toString())
        self.create_folder()
        self._files.deleteOnExit(self._path)

    @contextmanager
    def new_subfolder(self) -> Iterator[str]:
        """Create a uniquely named subdirectory, yield its name, and delete it on exit."""
        name = f"rolesieve-{uuid.uuid4().hex}"
        subfolder = self._hadoop_path(self._path, name)
        self._files.mkdirs(subfolder)
        try:
            yield name
        finally:
            self._files.delete(subfolder, True)
