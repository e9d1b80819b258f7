"""File operations that Spark's writers do not provide, for any Hadoop-compatible file system."""

from contextlib import closing
from typing import Self
from uuid import uuid4

from pyspark.sql import SparkSession


class FileSystem:
    """Wrapper around the Hadoop file system for `location`."""

    def __init__(self, spark: SparkSession, location: str) -> None:
        self._hadoop = spark._jvm.org.apache.hadoop.fs
        self._gateway = spark.sparkContext._gateway
        self._path = self._hadoop.Path
        conf = spark._jsparkSession.sessionState().newHadoopConf()
        self._fs = self._path(location).getFileSystem(conf)

    def exists(self, path: str) -> bool:
        return self._fs.exists(self._path(path))

    def names_in(self, directory: str, suffix: str = "") -> list[str]:
        """Return sorted entry names ending in `suffix`, or `[]` if the directory does not exist."""
        if not self.exists(directory):
            return []
        names = (
            entry.getPath().getName()
            for entry in self._fs.listStatus(self._path(directory))
        )
        return sorted(name for name in names if name.endswith(suffix))

    def qualified(self, path: str) -> str:
        """Return the fully qualified path, including scheme and authority."""
        return self._fs.makeQualified(self._path(path)).toString()

    def touch(self, path: str) -> None:
        self._fs.create(self._path(path)).close()

    def read_bytes(self, path: str) -> bytes:
        with closing(self._fs.open(self._path(path))) as stream:
            return bytes(stream.readAllBytes())

    def write_new(self, path: str, content: bytes) -> None:
        """Write a small file atomically. Raise `OSError` if it already exists."""
        temp_path = self._path(f"{path}.{uuid4().hex}.draft")
        with closing(self._fs.create(temp_path)) as stream:
            stream.write(content)
        if self.exists(path) or not self._fs.rename(temp_path, self._path(path)):
            raise OSError(f"could not create {path}")

    def replace_file(self, source: str, target: str) -> None:
        """Rename the fully written file `source` to `target`, overwriting any existing file."""
        if self._fs.isDirectory(self._path(target)):
            raise IsADirectoryError(target)
        options = self._gateway.new_array(self._hadoop.Options.Rename, 1)
        options[0] = self._hadoop.Options.Rename.OVERWRITE
        self._hadoop.FileUtil.rename(
            self._fs, self._path(source), self._path(target), options
        )


class UniqueFolder:
    """A uniquely named directory under `parent`. It is not shared, so it is safe to delete."""

    def __init__(self, spark: SparkSession, parent: str, prefix: str) -> None:
        self.path = f"{parent}/{prefix}-{uuid4().hex}"
        self._files = FileSystem(spark, parent)

    def remove(self, entry: str = "") -> None:
        """Recursively delete the directory, or only `entry` if given."""
        self._files._fs.delete(self._files._path(f"{self.path}/{entry}"), True)

    def __enter__(self) -> Self:
        return self

    def __exit__(self, *exc_info: object) -> None:
        self.remove()
