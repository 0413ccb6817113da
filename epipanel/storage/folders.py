"""File system helpers that work on any file system Spark is configured for."""

from __future__ import annotations

import hashlib
import uuid
from collections.abc import Callable, Iterable, Iterator, Sequence
from contextlib import closing, contextmanager

from pyspark.sql import DataFrame, SparkSession

CODEC = "zstd"


class Folder:
    """A path on a Hadoop-compatible file system. The path may not exist yet."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.spark = spark
        self._path = spark._jvm.org.apache.hadoop.fs.Path(str(path))
        self._files = self._path.getFileSystem(spark._jsc.hadoopConfiguration())
        self.path: str = self._path.toString()

    def __truediv__(self, name: str) -> Folder:
        return Folder(self.spark, f"{self.path}/{name}")

    @property
    def parent(self) -> Folder:
        """The parent directory."""
        return Folder(
            self.spark, self._files.makeQualified(self._path).getParent().toString()
        )

    def exists(self) -> bool:
        """Return whether this path exists."""
        return self._files.exists(self._path)

    def create(self) -> None:
        """Create this directory if it doesn't exist."""
        self._files.mkdirs(self._path)

    def names(self) -> list[str]:
        """Return the sorted entry names, or an empty list if the directory doesn't exist."""
        if not self.exists():
            return []
        return sorted(
            entry.getPath().getName() for entry in self._files.listStatus(self._path)
        )

    def stamp(self) -> str:
        """Return a signature, based only on file metadata, that changes on overwrite."""
        status = self._files.getFileStatus(self._path)
        return f"{status.getPath().toString()} {status.getModificationTime()} {self.size()}"

    def size(self) -> int:
        """Return the total size in bytes of all files at or below this path."""
        return self._files.getContentSummary(self._path).getLength()

    def write_text(self, text: str) -> None:
        """Write a small text file at this path, failing if it already exists."""
        with closing(self._files.create(self._path, False)) as stream:
            stream.write(text.encode())

    def read_text(self) -> str:
        """Return the content of a small text file."""
        with closing(self._files.open(self._path)) as stream:
            return stream.readAllBytes().decode()

    def move_to(self, target: Folder) -> None:
        """Move this directory with a single rename, failing if ``target`` exists."""
        if target.exists():
            raise FileExistsError(f"{target.path} exists already")
        target.parent.create()
        if not self._files.rename(self._path, target._path):
            raise OSError(f"could not move {self.path} to {target.path}")

    def gather_parts(
        self, source: Folder, make_file_name: Callable[[str, str], str]
    ) -> None:
        """Move the files of a dataset partitioned by one column into this directory.

        Each file is renamed to ``make_file_name(partition_value, original_name)``.
        """
        hadoop_path = self.spark._jvm.org.apache.hadoop.fs.Path
        for name in source.names():
            _, is_partition, partition_value = name.partition("=")
            for entry in (
                self._files.listStatus(hadoop_path(source._path, name))
                if is_partition
                else ()
            ):
                file = entry.getPath()
                target = hadoop_path(
                    self._path, make_file_name(partition_value, file.getName())
                )
                self._files.mkdirs(target.getParent())
                if not self._files.rename(file, target):
                    raise OSError(f"could not move {file.toString()} to {self.path}")

    @contextmanager
    def staging(self) -> Iterator[Folder]:
        """Yield a unique hidden staging path under this directory and clean it up on exit."""
        staging_dir = self / f"_staging-{uuid.uuid4().hex}"
        try:
            yield staging_dir
        finally:
            self._files.delete(staging_dir._path, True)


def fingerprint(folders: Iterable[Folder]) -> str:
    """Return a short metadata hash that changes when any of the folders is overwritten."""
    signatures = "\n".join(folder.stamp() for folder in folders)
    return hashlib.sha256(signatures.encode()).hexdigest()[:32]


def write_atomically(
    df: DataFrame, target: Folder, partition_by: Sequence[str] = ()
) -> None:
    """Atomically write a DataFrame to a new Parquet directory."""
    if target.exists():
        raise FileExistsError(f"{target.path} exists already")
    with target.parent.staging() as staging_dir:
        df.write.parquet(
            staging_dir.path, partitionBy=list(partition_by), compression=CODEC
        )
        staging_dir.move_to(target)


def create_table(
    df: DataFrame, path: str, partition_by: Sequence[str] = ()
) -> DataFrame:
    """Write a DataFrame as a new Parquet table and read it back."""
    write_atomically(df, Folder(df.sparkSession, path), partition_by)
    return df.sparkSession.read.schema(df.schema).parquet(path)
