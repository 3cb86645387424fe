"""File utilities for any Hadoop-compatible file system."""

from __future__ import annotations

import re
import uuid
from urllib.parse import unquote

from pyspark.errors import IllegalArgumentException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

WRITE_ID = "write_id"

# Spark's partition directory naming: the prefix, the placeholder for empty values, and the escaped characters.
_MONTH_PREFIX = "month="
_HIVE_DEFAULT_PARTITION = "__HIVE_DEFAULT_PARTITION__"
_PARTITION_ESCAPE_PATTERN = re.compile(r"""[\x01-\x1f"#%'*/:=?\\\x7f{\[\]^]""")


def month_partition_name(month: str) -> str:
    """Return the escaped partition directory name for a month."""
    return _MONTH_PREFIX + (
        _PARTITION_ESCAPE_PATTERN.sub(lambda match: f"%{ord(match[0]):02X}", month)
        or _HIVE_DEFAULT_PARTITION
    )


def append_by_month(
    rows: DataFrame, data_format: str, write_id: str | None = None, /, **options: str
) -> None:
    """Append rows to the table at ``path`` as new ``month=<label>/write_id=<unique>`` partitions.

    Spark's append mode shares one staging directory between writers, so it can commit files left by a killed
    job or delete those of a running one. Dynamic partition overwrite stages each write separately, and the
    unique write ID ensures that no existing data is replaced.
    """
    writer = rows.withColumn(
        WRITE_ID, lit(write_id or f"w{uuid.uuid4().hex}")
    ).write.partitionBy("month", WRITE_ID)
    writer.format(data_format).options(
        **options, partitionOverwriteMode="dynamic"
    ).mode("overwrite").save()


class Folder:
    """Wrapper for a Hadoop path and its direct children. The path does not need to exist."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = str(path).rstrip("/")
        self._as_hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._hadoop_path = self._as_hadoop_path(self.path)
        self._fs = self._hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration())

    def __truediv__(self, name: str) -> Folder:
        return Folder(self.spark, f"{self.path}/{name}")

    def exists(self) -> bool:
        """Return whether this path exists."""
        return self._fs.exists(self._hadoop_path)

    def create(self) -> None:
        """Create the directory if the path does not exist."""
        if not self.exists():
            self._fs.mkdirs(self._hadoop_path)

    def is_file(self) -> bool:
        """Return whether this path is a file."""
        return self._fs.isFile(self._hadoop_path)

    def is_named(self, path: str) -> bool:
        """Return whether ``path`` resolves to this folder's fully qualified path."""
        try:
            other = self._as_hadoop_path(path).makeQualified(
                self._fs.getUri(), self._fs.getWorkingDirectory()
            )
        except IllegalArgumentException:
            return False
        return other.equals(self._fs.makeQualified(self._hadoop_path))

    def has(self, name: str) -> bool:
        """Return whether a file or directory exists at the given relative path."""
        return self._fs.exists(self._child(name))

    def first_missing(self, pattern: str, start: int = 0) -> int:
        """Return the next index after consecutively numbered names, such as ``batch={}``.

        Uses exponential and binary search to avoid listing the directory.
        """
        last, step = start - 1, 1
        while self.has(pattern.format(last + step)):
            last, step = last + step, 2 * step
        while step := step // 2:
            last += step if self.has(pattern.format(last + step)) else 0
        return last + 1

    def unused_child(self, name: str) -> Folder:
        """Return the next unused child path in the sequence ``name``, ``name.2``, ``name.3``, etc."""
        return self / (
            f"{name}.{self.first_missing(name + '.{}', 2)}" if self.has(name) else name
        )

    def names(self) -> list[str]:
        """Return the sorted entry names, or an empty list if the directory does not exist."""
        if not self.exists():
            return []
        return sorted(
            status.getPath().getName()
            for status in self._fs.listStatus(self._hadoop_path)
        )

    def months(self) -> list[str]:
        """Return the sorted month partition values in this directory."""
        values = (
            name.removeprefix(_MONTH_PREFIX)
            for name in self.names()
            if name.startswith(_MONTH_PREFIX)
        )
        return sorted(
            "" if value == _HIVE_DEFAULT_PARTITION else unquote(value)
            for value in values
        )

    def any_data_file(self) -> str | None:
        """Return the name of one file that Spark would read, if any, without listing the whole directory."""
        if not self.exists():
            return None
        entries = self._fs.listStatusIterator(self._hadoop_path)
        while entries.hasNext():
            name = entries.next().getPath().getName()
            if not name.startswith(("_", ".")):
                return name
        return None

    def read_text(self, name: str) -> str:
        """Read a small file as text."""
        return self.read_bytes(name).decode()

    def read_bytes(self, name: str) -> bytes:
        """Read a small file as bytes."""
        stream = self._fs.open(self._child(name))
        try:
            return bytes(stream.readAllBytes())
        finally:
            stream.close()

    def create_text(self, name: str, text: str = "") -> None:
        """Atomically create a small text file."""
        self.create_bytes(name, text.encode())

    def create_bytes(self, name: str, content: bytes) -> None:
        """Atomically create a small file by writing to a temporary path and renaming it."""
        if self.has(name):
            raise FileExistsError(f"{self.path}/{name}")
        temp_path = self._child(f"_{uuid.uuid4().hex}.draft")
        stream = self._fs.create(temp_path, False)
        try:
            stream.write(content)
        finally:
            stream.close()
        if not self._fs.rename(temp_path, self._child(name)):
            raise OSError(f"could not create {self.path}/{name}")

    def _child(self, name: str):
        return self._as_hadoop_path(f"{self.path}/{name}")
