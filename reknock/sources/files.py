"""File operations for jobs, on any Hadoop-compatible file system."""

import uuid
from collections.abc import Iterator
from contextlib import closing, contextmanager
from functools import cached_property

from py4j.java_gateway import JavaClass, JavaObject
from pyspark.sql import DataFrame, SparkSession

from reknock.session import FILE_DEFAULTS, default_settings


class Location:
    """A path on a Hadoop file system, accessed with the session's credentials."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.spark = spark
        self.path = str(path).rstrip("/")
        self._own_folders: dict[str, Location] = {}

    def __str__(self) -> str:
        return self.path

    def __truediv__(self, name: str) -> "Location":
        return Location(self.spark, f"{self.path}/{name}")

    @property
    def name(self) -> str:
        return self.path.rpartition("/")[2]

    @property
    def parent(self) -> "Location":
        return Location(self.spark, self._hadoop_path.getParent().toString() or ".")

    @property
    def uri(self) -> str:
        """The fully qualified URI, for clients other than Spark."""
        return self._file_system.makeQualified(self._hadoop_path).toUri().toString()

    @property
    def qualified(self) -> str:
        """The fully qualified path, for the Spark catalog."""
        return self._file_system.makeQualified(self._hadoop_path).toString()

    def exists(self) -> bool:
        return self._file_system.exists(self._hadoop_path)

    def is_file(self) -> bool:
        return self._file_system.isFile(self._hadoop_path)

    def size(self) -> int:
        return self._file_system.getFileStatus(self._hadoop_path).getLen()

    def names(self) -> list[str]:
        """Return this directory's sorted entry names, or an empty list if it does not exist."""
        if not self.exists():
            return []
        # Fetch the listing as a single string to avoid a slow Py4J round trip per entry.
        statuses = self._file_system.listStatus(self._hadoop_path)
        paths = self._java("org.apache.hadoop.fs.FileUtil").stat2Paths(statuses)
        listing = self._java("scala.Predef").genericWrapArray(paths).mkString("\0")
        return sorted(path.rpartition("/")[2] for path in listing.split("\0") if path)

    def row_groups(self) -> int:
        """Return the number of row groups, which tasks can read independently, in a Parquet file."""
        input_file_class = self._java("org.apache.parquet.hadoop.util.HadoopInputFile")
        input_file = input_file_class.fromPath(
            self._hadoop_path, self._file_system.getConf()
        )
        reader = self._java("org.apache.parquet.hadoop.ParquetFileReader").open(
            input_file
        )
        with closing(reader):
            return reader.getRowGroups().size()

    def make_folder(self) -> None:
        self._file_system.mkdirs(self._hadoop_path)

    def move_to(self, target: "Location") -> None:
        """Rename this path to ``target``, which must not exist."""
        if target.exists():
            raise FileExistsError(f"{target} exists already")
        target.parent.make_folder()
        self._rename(target)

    def write_rows(
        self, df: DataFrame, *partition_by: str, file_format: str = "parquet"
    ) -> None:
        """Write ``df`` to this directory, which must not exist."""
        with default_settings(df.sparkSession, FILE_DEFAULTS):
            df.write.format(file_format).partitionBy(*partition_by).save(self.path)

    def read_text(self) -> str:
        with closing(self._file_system.open(self._hadoop_path)) as stream:
            return bytes(stream.readAllBytes()).decode()

    def write_text_once(self, text: str) -> None:
        """Create this file atomically unless it exists, so a crash cannot leave a partial file."""
        if not self.exists():
            with self.parent.staging() as staging:
                staging._write_text(text)
                staging._rename(self)

    def commit_text(self, text: str) -> None:
        """Like ``write_text_once``, but raise ``FileExistsError`` if the file exists."""
        with self.parent.staging() as staging:
            staging._write_text(text)
            staging.move_to(self)

    def own_folder(self, prefix: str) -> "Location":
        """Return a unique path in this directory that only this instance can ``discard``."""
        directory = self / f"{prefix}-{uuid.uuid4().hex}"
        self._own_folders[directory.name] = directory
        return directory

    def discard(self, name: str) -> bool:
        """Delete the named directory if it came from ``own_folder``. Return True if deleted."""
        directory = self._own_folders.pop(name, None)
        return directory is not None and self._file_system.delete(
            directory._hadoop_path, True
        )

    @contextmanager
    def staging(self, prefix: str = "_writing") -> Iterator["Location"]:
        """Yield a unique staging path in this directory, and delete anything left there on exit.

        Spark's readers ignore the path if ``prefix`` starts with ``_``, as it does by default.
        """
        staging = self / f"{prefix}-{uuid.uuid4().hex}"
        try:
            yield staging
        finally:
            self._file_system.delete(staging._hadoop_path, True)

    def scratch(self, prefix: str) -> "Location":
        """Create a temporary subdirectory that is deleted when the application exits."""
        directory = self / f"{prefix}-{uuid.uuid4().hex}"
        directory.make_folder()
        self._file_system.deleteOnExit(directory._hadoop_path)
        return directory

    def _write_text(self, text: str) -> None:
        with closing(self._file_system.create(self._hadoop_path)) as stream:
            stream.write(text.encode())

    def _rename(self, target: "Location") -> None:
        if not self._file_system.rename(self._hadoop_path, target._hadoop_path):
            raise OSError(f"could not rename {self} to {target}")

    def _java(self, class_name: str) -> JavaClass:
        return getattr(self.spark._jvm, class_name)

    @cached_property
    def _hadoop_path(self) -> JavaObject:
        return self._java("org.apache.hadoop.fs.Path")(self.path)

    @cached_property
    def _file_system(self) -> JavaObject:
        return self._hadoop_path.getFileSystem(self.spark._jsc.hadoopConfiguration())
