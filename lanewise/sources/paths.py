"""Paths on whichever file system Spark is configured for: local, HDFS or an object store."""

from __future__ import annotations

import posixpath
from contextlib import closing
from functools import cached_property
from os import PathLike

from py4j.java_gateway import JavaObject
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType


class SharedPath:
    """A file or directory accessible from every node in the cluster."""

    def __init__(self, spark: SparkSession, location: str | PathLike) -> None:
        self.spark = spark
        self._location = str(location)

    def __str__(self) -> str:
        return self._location

    def __truediv__(self, name: str) -> SharedPath:
        return SharedPath(self.spark, posixpath.join(self._location, name))

    def exists(self) -> bool:
        """Return whether this path exists."""
        return self._file_system.exists(self._path)

    def is_file(self) -> bool:
        """Return whether this path is a regular file."""
        return self._file_system.isFile(self._path)

    def size(self) -> int:
        """Return the total size in bytes of all files under this path."""
        return self._file_system.getContentSummary(self._path).getLength()

    def names(self) -> list[str]:
        """Return this directory's sorted entry names, or an empty list if it does not exist."""
        if not self.exists():
            return []
        return sorted(
            status.getPath().getName()
            for status in self._file_system.listStatus(self._path)
        )

    def count(self, pattern: str) -> int:
        """Count the entries in this directory that match a glob ``pattern``."""
        return len(self._file_system.globStatus((self / pattern)._path) or ())

    def partition_values(self, column: str) -> list[str]:
        """Return the values of this table's partition ``column`` as sorted strings."""
        prefix = f"{column}="
        return [
            name.removeprefix(prefix)
            for name in self.names()
            if name.startswith(prefix)
        ]

    def read_parquet(self, schema: StructType | str) -> DataFrame:
        """Read the Parquet table at this path."""
        return self.spark.read.schema(schema).parquet(self._location)

    def read_parquet_or_empty(self, schema: StructType | str) -> DataFrame:
        """Read the Parquet table, or return an empty DataFrame if this path does not exist."""
        return self.read_parquet(schema) if self.exists() else self._no_rows(schema)

    def read_folders(self, schema: StructType | str, names: list[str]) -> DataFrame:
        """Read the Parquet files in the named subdirectories, without listing any others."""
        paths = [str(self / name) for name in names]
        return (
            self.spark.read.schema(schema).parquet(*paths)
            if names
            else self._no_rows(schema)
        )

    def replace_parquet(self, df: DataFrame) -> DataFrame:
        """Overwrite the Parquet table at this path with ``df`` and read it back."""
        df.write.parquet(self._location, "overwrite")
        return self.read_parquet(df.schema)

    def read_text(self) -> str:
        """Read a small file as text."""
        with closing(self._file_system.open(self._path)) as stream:
            return stream.readAllBytes().decode()

    def write_text(self, text: str = "") -> None:
        """Write a small file, such as a marker or a report."""
        self.write_bytes(text.encode())

    def write_bytes(self, content: bytes) -> None:
        """Write a small binary file."""
        with closing(self._file_system.create(self._path, True)) as stream:
            stream.write(content)

    def publish_text(self, text: str) -> None:
        """Atomically create a small file by renaming a temporary one. Fail if the path exists."""
        temp_path = SharedPath(self.spark, f"{self}.draft")
        temp_path.write_text(text)
        if self.exists() or not self._file_system.rename(temp_path._path, self._path):
            raise FileExistsError(self._location)

    def expire_at_exit(self) -> None:
        """Mark a directory that this application has just created for deletion on exit."""
        self._file_system.deleteOnExit(self._path)

    def _no_rows(self, schema: StructType | str) -> DataFrame:
        # The limit lets the optimizer see that the table is empty.
        return self.spark.createDataFrame([], schema).limit(0)

    @cached_property
    def _path(self) -> JavaObject:
        return self.spark._jvm.org.apache.hadoop.fs.Path(self._location)

    @cached_property
    def _file_system(self) -> JavaObject:
        return self._path.getFileSystem(self.spark._jsc.hadoopConfiguration())
