"""Versioned output folders with atomic commits.

A job writes to a staging folder and commits by renaming it to ``folder_version=<n>``. Readers see only committed
versions, so a job that fails midway has no effect, and versions are never overwritten or deleted. Like Spark's
streaming checkpoints, this requires a file system with atomic renames.
"""

import json
import uuid
from collections.abc import Callable, Iterator
from contextlib import closing, contextmanager, suppress

from py4j.protocol import Py4JJavaError
from pyspark.sql import SparkSession

VERSION_GLOB = "folder_version=*"

# Points to a recent version so that readers can find the latest one without listing every version.
_POINTER_FILE = "_recent.json"
_POINTER_UPDATE_INTERVAL = 16


class ConcurrentWriteError(RuntimeError):
    """Another job committed a conflicting version first. This write had no effect; retry the job."""


class VersionedFolder:
    """The latest version of the folder at ``path`` as of when it was opened; ``number`` is 0 if there is none."""

    def __init__(self, spark: SparkSession, path: str):
        self.path = path.rstrip("/")
        self._hadoop_path = spark._jvm.org.apache.hadoop.fs.Path
        self._files = self._hadoop_path(self.path).getFileSystem(
            spark._jsc.hadoopConfiguration()
        )
        self.number = self._newest_number()

    @property
    def current(self) -> str:
        return f"{self.path}/{format_version_folder(self.number)}"

    def new_staging(self) -> str:
        return f"{self.path}/_staging/_{uuid.uuid4().hex}"

    def publish(self, staging_path: str) -> bool:
        """Commit a staging folder as the next version. Return False if another job has already committed one."""
        source = self._hadoop_path(staging_path)
        target = self._hadoop_path(
            f"{self.path}/{format_version_folder(self.number + 1)}"
        )
        if self._newest_number() != self.number:
            return False
        # If the target is created concurrently, Hadoop moves the source *into* it; the underscore prefix hides it there.
        if not self._files.rename(source, target) or self._files.exists(
            self._hadoop_path(target, source.getName())
        ):
            raise ConcurrentWriteError(
                f"could not publish version {self.number + 1} of {self.path}"
            )
        self.number += 1
        if self.number % _POINTER_UPDATE_INTERVAL == 0:
            self.move_pointer()
        return True

    def move_pointer(self) -> None:
        """Update the pointer file to this version. Versions after the old pointer must not be deleted until then."""
        self.write_json(f"{self.path}/{_POINTER_FILE}", {"number": self.number})

    @contextmanager
    def next_version(self) -> Iterator[str]:
        """Yield a staging folder and commit it as the next version if the block exits without an error."""
        staging_path = self.new_staging()
        yield staging_path
        if not self.publish(staging_path):
            raise ConcurrentWriteError(f"{self.path} has a newer version")

    def find(self, pattern: str) -> list[str]:
        """Return the sorted absolute paths that match a glob pattern."""
        return [
            status.getPath().toString()
            for status in self._files.globStatus(self._hadoop_path(pattern)) or []
        ]

    def holds(self, name: str) -> bool:
        return self._files.exists(self._hadoop_path(f"{self.path}/{name}"))

    def read_json(self, file_path: str) -> dict:
        with closing(self._files.open(self._hadoop_path(file_path))) as stream:
            return json.loads(stream.readAllBytes())

    def write_json(self, file_path: str, content: dict) -> None:
        with closing(self._files.create(self._hadoop_path(file_path))) as stream:
            stream.write(json.dumps(content).encode())

    def _newest_number(self) -> int:
        if version := self._pointed_number():
            while self.holds(format_version_folder(version + 1)):
                version += 1
            return version
        version_statuses = self._files.globStatus(
            self._hadoop_path(f"{self.path}/{VERSION_GLOB}")
        )
        return (
            int(parse_partition_value(version_statuses[-1].getPath().getName()))
            if version_statuses
            else 0
        )

    def _pointed_number(self) -> int:
        """Return the pointer's version, or 0 if the pointer is missing, partly written or refers to a deleted version."""
        with suppress(Py4JJavaError, json.JSONDecodeError):
            if self.holds(_POINTER_FILE):
                version = self.read_json(f"{self.path}/{_POINTER_FILE}")["number"]
                return version if self.holds(format_version_folder(version)) else 0
        return 0


class AtomicJsonValue:
    """A small JSON object, such as a cursor, that is replaced atomically. ``value`` is None before the first save."""

    _FILE = "value.json"

    def __init__(self, spark: SparkSession, location: str):
        self._folder = VersionedFolder(spark, location)
        self.value = (
            self._folder.read_json(f"{self._folder.current}/{self._FILE}")
            if self._folder.number
            else None
        )

    def save(self, value: dict) -> dict:
        with self._folder.next_version() as staging_path:
            self._folder.write_json(f"{staging_path}/{self._FILE}", value)
        self.value = value
        return value

    def or_save(self, default_factory: Callable[[], dict]) -> dict:
        """Return the stored value, or save and return ``default_factory()`` if there is none."""
        return self.save(default_factory()) if self.value is None else self.value


def format_version_folder(version: int) -> str:
    return f"folder_version={version:010d}"


def parse_partition_value(folder: str) -> str:
    """Extract the value from a ``name=value`` folder name."""
    return folder.rpartition("=")[2]


def get_qualified_path(spark: SparkSession, location: str) -> str:
    """Return the fully qualified path (scheme and absolute path), as Spark reports it."""
    path = spark._jvm.org.apache.hadoop.fs.Path(location)
    return (
        path.getFileSystem(spark._jsc.hadoopConfiguration())
        .makeQualified(path)
        .toString()
    )
