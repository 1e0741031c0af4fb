"""Basic file operations for any Hadoop-compatible file system."""

import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from typing import NamedTuple

from py4j.protocol import Py4JJavaError
from pyspark.sql import SparkSession


class FileMetadata(NamedTuple):
    """A file's relative path, size and modification time."""

    path: str
    size: int
    modified: int


class Folder:
    """A folder path that may not exist yet. `folder / "name"` returns a child path."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = str(path).rstrip("/")

    def __truediv__(self, name: str) -> "Folder":
        return Folder(self.spark, f"{self.path}/{name}")

    def __repr__(self) -> str:
        return f"Folder({self.path!r})"

    @property
    def name(self) -> str:
        return self.path.rpartition("/")[2]

    def entries(self) -> list[str]:
        """Return sorted file and subfolder names, or an empty list if the folder doesn't exist."""
        return sorted(status.getPath().getName() for status in self._listing())

    def files(self) -> Iterator[FileMetadata]:
        """Yield file metadata recursively, skipping entries that Spark treats as hidden."""
        for status in self._listing():
            name = status.getPath().getName()
            if name.startswith((".", "_")):
                continue
            if status.isDirectory():
                yield from (
                    f._replace(path=f"{name}/{f.path}") for f in (self / name).files()
                )
            else:
                yield FileMetadata(name, status.getLen(), status.getModificationTime())

    def entry_count(self) -> int:
        """Count the entries without fetching each name from the JVM."""
        return len(self._listing())

    def existing(self) -> "Folder":
        """Return this folder, or raise FileNotFoundError if it doesn't exist."""
        filesystem, path = self._hadoop()
        if not filesystem.exists(path):
            raise FileNotFoundError(f"There is no folder {self.path}")
        return self

    def create(self) -> "Folder":
        """Create the folder, with its parents, unless it exists."""
        filesystem, path = self._hadoop()
        filesystem.mkdirs(path)
        return self

    def mark(self, name: str) -> None:
        """Create an empty marker file in the folder; raise FileExistsError if it already exists."""
        filesystem, path = (self / name)._hadoop()
        try:
            filesystem.create(path, False).close()
        except Py4JJavaError as error:
            if filesystem.exists(path):
                raise FileExistsError(f"{self.path}/{name}") from error
            raise

    def copy_to(self, target: "Folder") -> "Folder":
        """Copy the file at this path to `target` and return `target`. Intended for small files."""
        hadoop_conf = self.spark._jsc.hadoopConfiguration()
        self._hadoop_class("FileUtil").copy(
            *self._hadoop(), *target._hadoop(), False, hadoop_conf
        )
        return target

    def move_over(self, target: "Folder") -> None:
        """Rename the file at this path to overwrite `target`, atomically where supported."""
        rename_enum = self._hadoop_class("Options$Rename")
        options = self.spark.sparkContext._gateway.new_array(rename_enum, 1)
        options[0] = rename_enum.OVERWRITE
        filesystem, path = self._hadoop()
        file_context_cls = self._hadoop_class("FileContext")
        file_context = file_context_cls.getFileContext(
            filesystem.getUri(), filesystem.getConf()
        )
        file_context.rename(path, target._hadoop()[1], options)

    def _listing(self):
        filesystem, path = self._hadoop()
        return filesystem.listStatus(path) if filesystem.exists(path) else []

    def _hadoop(self):
        path = self._hadoop_class("Path")(self.path)
        return path.getFileSystem(self.spark._jsc.hadoopConfiguration()), path

    def _hadoop_class(self, name: str):
        return getattr(self.spark._jvm, f"org.apache.hadoop.fs.{name}")


@contextmanager
def staging_folder(parent: Folder) -> Iterator[Folder]:
    """Create a hidden temporary folder inside `parent` and delete it on exit."""
    staging = (parent / f"_staging_{uuid.uuid4().hex}").create()
    try:
        yield staging
    finally:
        filesystem, path = staging._hadoop()
        filesystem.delete(path, True)
