"""File and directory operations on any file system that Spark can access."""

from __future__ import annotations

import uuid
from collections.abc import Callable
from functools import cached_property

from pyspark.sql import SparkSession


class Location:
    """A path with the file system operations that jobs need alongside Spark reads and writes."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = str(path).rstrip("/")

    def __truediv__(self, name: str) -> Location:
        return Location(self.spark, f"{self.path}/{name}")

    def __repr__(self) -> str:
        return f"Location({self.path!r})"

    @cached_property
    def _hadoop_path(self):
        return getattr(self.spark._jvm, "org.apache.hadoop.fs.Path")(self.path)

    @cached_property
    def _file_system(self):
        return self._hadoop_path.getFileSystem(self.spark._jsc.hadoopConfiguration())

    @property
    def scheme(self) -> str:
        """The file system's URI scheme, such as `file` or `hdfs`."""
        return self._file_system.getUri().getScheme()

    def exists(self) -> bool:
        return self._file_system.exists(self._hadoop_path)

    def children(self) -> list[str]:
        """Return the names of this directory's direct children, or [] if it does not exist."""
        if not self.exists():
            return []
        entries = self._file_system.listStatus(self._hadoop_path)
        return [entry.getPath().getName() for entry in entries]

    def numbers(self, key: str) -> list[int]:
        """Return the numbers from entries named `<key>=<number>`, in ascending order."""
        prefix = f"{key}="
        names = [name for name in self.children() if name.startswith(prefix)]
        return sorted(int(name.removeprefix(prefix)) for name in names)

    def create_folder(self) -> Location:
        self._file_system.mkdirs(self._hadoop_path)
        return self

    def move_to(self, target: Location) -> None:
        if not self._file_system.rename(self._hadoop_path, target._hadoop_path):
            raise OSError(f"could not move {self.path} to {target.path}")

    def read_text(self) -> str:
        stream = self._file_system.open(self._hadoop_path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def write_text(self, text: str) -> None:
        """Write `text` to a new file; fail if the file already exists."""
        stream = self._file_system.create(self._hadoop_path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()

    def commit(self, name: str, write_fn: Callable[[Location], None]) -> bool:
        """Create the entry `name` in this directory atomically and idempotently.

        `write_fn` writes to a hidden staging path that is then renamed, so readers never see a
        partial write and a failed attempt needs no cleanup before a retry.
        Returns False, without calling `write_fn`, if the entry already exists.
        """
        target = self / name
        if target.exists():
            return False
        staging = self / f"_draft-{uuid.uuid4().hex}"
        write_fn(staging)
        staging.move_to(target)
        return True


class WorkFolder(Location):
    """A job's private working directory, which tracks the entries this run commits under it.

    Only tracked entries can be deleted. Existing entries, even from earlier runs, are preserved.
    """

    def __init__(
        self, spark: SparkSession, path: str, committed: set[str] | None = None
    ):
        super().__init__(spark, path)
        self._committed = set() if committed is None else committed

    def __truediv__(self, name: str) -> WorkFolder:
        return WorkFolder(self.spark, f"{self.path}/{name}", self._committed)

    def commit(self, name: str, write_fn: Callable[[Location], None]) -> bool:
        is_new = super().commit(name, write_fn)
        if is_new:
            self._committed.add((self / name).path)
        return is_new

    def publish(
        self, name: str, write_fn: Callable[[Location], None], target: Location
    ) -> None:
        """Commit an entry and move it to `target`, for readers that are not version-aware.

        An existing `target` is first moved into this directory, and later deleted if this run
        committed it. The swap is not atomic: `target` is briefly missing.
        """
        is_new = self.commit(name, write_fn)
        outdated = self / f"outdated-{uuid.uuid4().hex}"
        if target.exists():
            target.move_to(outdated)
        if target.path in self._committed:
            self._committed.add(outdated.path)
        self._committed -= {target.path, (self / name).path}
        (self / name).move_to(target)
        if is_new:
            self._committed.add(target.path)
        outdated.retire()

    def retire(self) -> None:
        """Delete this entry if this run has committed it."""
        if self.path in self._committed:
            self._file_system.delete(self._hadoop_path, True)
            self._committed.remove(self.path)
