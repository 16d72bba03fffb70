"""Crash-safe commits to an output folder.

Spark's overwrite mode deletes the old files before the new ones are committed. Here, new files are
staged next to the folder and committed by a single rename to ``<folder>.pending``. The replaced files
are then moved out and the new ones moved in. If this is interrupted, the next writer completes the
commit, and reads fail until it does. Nothing is deleted: replaced files are archived in
``<folder>.history``.

Requires a single writer per folder and a file system with atomic renames.
"""

import json
import posixpath
import time
import uuid
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager

from pyarrow import fs
from pyspark.sql import SparkSession

# Callback that writes files to the given staging folder.
Writer = Callable[[str], None]

_WHOLE_FOLDER = ""


def resolve_arrow_path(path: str) -> tuple[fs.FileSystem, str]:
    """Resolve a fully qualified path to an Arrow file system and a path within it, for file access on executors."""
    scheme, _, rest = path.partition(":")
    if scheme == "file":
        return fs.LocalFileSystem(), rest
    return fs.FileSystem.from_uri(f"{'s3' if scheme == 's3a' else scheme}:{rest}")


class FileSystem:
    """A Hadoop FileSystem wrapper for operations that Spark's readers and writers do not expose."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        sc = spark.sparkContext
        self._path = getattr(sc._jvm, "org.apache.hadoop.fs.Path")
        self._hadoop = self._path(path).getFileSystem(sc._jsc.hadoopConfiguration())

    def qualified(self, path: str) -> str:
        """Return the fully qualified path, including its scheme."""
        return self._hadoop.makeQualified(self._path(path)).toString()

    def exists(self, path: str) -> bool:
        return self._hadoop.exists(self._path(path))

    def names_in(self, folder: str) -> list[str]:
        return [
            status.getPath().getName()
            for status in self._hadoop.listStatus(self._path(folder))
        ]

    def make_folder(self, path: str) -> None:
        self._hadoop.mkdirs(self._path(path))

    def move(self, source: str, target: str) -> None:
        """Rename ``source`` to ``target``, creating parent folders as needed. The target must not exist."""
        self.make_folder(posixpath.dirname(target))
        if not self._hadoop.rename(self._path(source), self._path(target)):
            raise OSError(f"could not move {source} to {target}")

    def remove(self, path: str) -> None:
        """Delete ``path`` recursively. Use only on scratch folders created by the caller."""
        self._hadoop.delete(self._path(path), True)

    def write_text(self, path: str, text: str) -> None:
        stream = self._hadoop.create(self._path(path))
        try:
            stream.write(text.encode())
        finally:
            stream.close()

    def read_text(self, path: str) -> str:
        stream = self._hadoop.open(self._path(path))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()


@contextmanager
def settled(spark: SparkSession, path: str) -> Iterator[None]:
    """Guard a block that lists a folder for reading. Raise ``OSError`` if a commit is pending on entry or exit."""
    filesystem = FileSystem(spark, path)

    def check_no_pending_commit() -> None:
        if filesystem.exists(f"{path}.pending"):
            raise OSError(
                f"{path} is half changed; let the job that writes it finish, or run that job again"
            )

    check_no_pending_commit()
    yield
    check_no_pending_commit()


class OutputFolder:
    """A write handle for a folder. Completes any interrupted commit on initialization."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._files = FileSystem(spark, path)
        self.path = self._files.qualified(path)
        self.ledger_path = f"{self.path}.ledger"
        self._pending = f"{self.path}.pending"
        if self._files.exists(self._pending):
            self._apply_pending()

    def exists(self) -> bool:
        return self._files.exists(self.path)

    def replace(self, write: Writer) -> None:
        """Replace the folder's entire contents with the files ``write`` creates in a staging folder."""
        self.change(write, replaced=[_WHOLE_FOLDER])

    def change(
        self,
        write: Writer,
        replaced: Sequence[str] = (),
        write_ledger: Writer | None = None,
    ) -> None:
        """Atomically add the files created by ``write`` and archive the ``replaced`` ones.

        ``replaced`` holds paths relative to the folder, which ``write`` can still read. Files created by
        ``write_ledger`` go to ``ledger_path`` in the same commit and are never archived by later commits.
        """
        staging_dir = f"{self.path}.staged-{uuid.uuid4().hex}"
        if write_ledger:
            write_ledger(f"{staging_dir}/ledger")
        elif not self.exists():
            write(staging_dir)
            self._files.move(staging_dir, self.path)
            return
        write(f"{staging_dir}/new")
        self._files.write_text(
            f"{staging_dir}/replaced.json", json.dumps(list(replaced))
        )
        self._files.move(staging_dir, self._pending)
        self._apply_pending()

    def _apply_pending(self) -> None:
        for name in json.loads(self._files.read_text(f"{self._pending}/replaced.json")):
            archive_path = f"{self._pending}/old/{name}".rstrip("/")
            if not self._files.exists(archive_path):
                self._files.move(f"{self.path}/{name}", archive_path)
        for name, target in ("new", self.path), ("ledger", self.ledger_path):
            if self._files.exists(f"{self._pending}/{name}"):
                self._move_into(f"{self._pending}/{name}", target)
        timestamp = time.strftime("%Y%m%dT%H%M%SZ", time.gmtime())
        self._files.move(
            self._pending, f"{self.path}.history/{timestamp}-{uuid.uuid4().hex[:8]}"
        )

    def _move_into(self, source: str, target: str) -> None:
        """Merge folders recursively. Spark data file names are unique, so only folders and marker files can collide."""
        if not self._files.exists(target):
            self._files.move(source, target)
            return
        for name in self._files.names_in(source):
            if not name.startswith("_"):
                self._move_into(f"{source}/{name}", f"{target}/{name}")
