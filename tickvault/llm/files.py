"""Direct file I/O from tasks, for formats that have no Spark writer.

Each task attempt writes to a unique hidden staging file and renames it to a content-addressed name when complete.
Retries are therefore idempotent, and failed attempts leave no visible partial files. A manifest that Spark commits as
Parquet determines which files belong to the output.
"""

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

import pyarrow as pa
import xxhash
from pyarrow.fs import FileSystem, FileType, LocalFileSystem
from pyspark import TaskContext


class StagedFile:
    """An output file in ``directory`` that stays hidden until it is published."""

    def __init__(self, directory: str):
        self._files, self._folder = _resolve_filesystem(directory)
        self._files.create_dir(self._folder)
        self._draft = f"{self._folder}/_unfinished-{uuid.uuid4().hex}"
        self._stream = self._files.open_output_stream(
            self._draft, compression=None, buffer_size=2**20
        )
        self._digest = xxhash.xxh3_64()
        self.size = 0

    @property
    def closed(self) -> bool:
        return self._stream.closed

    def write(self, content: bytes | pa.Buffer) -> None:
        self._digest.update(content)
        self.size += self._stream.write(content)

    def publish(self, filename: str) -> str:
        self._stream.close()
        self._files.move(self._draft, f"{self._folder}/{filename}")
        return filename

    def publish_part(self, part_number: int, suffix: str) -> str:
        """Publish as a part file named by partition id, part number and content hash, and return the filename."""
        partition_id = TaskContext.get().partitionId()
        return self.publish(
            f"part-{partition_id:07d}-{part_number:05d}-{self._digest.hexdigest()}{suffix}"
        )


def exists(location: str) -> bool:
    fs, path = _resolve_filesystem(location)
    return fs.get_file_info(path).type == FileType.File


@contextmanager
def open_file(location: str) -> Iterator[pa.NativeFile]:
    """Open a file for random access. Local files are memory-mapped for zero-copy reads."""
    fs, path = _resolve_filesystem(location)
    with (
        pa.memory_map(path)
        if isinstance(fs, LocalFileSystem)
        else fs.open_input_file(path)
    ) as file:
        yield file


def _resolve_filesystem(location: str) -> tuple[FileSystem, str]:
    """Resolve a Spark path or URI to an Arrow filesystem and path."""
    if location.startswith(("file:", "/")):
        return LocalFileSystem(), "/" + location.removeprefix("file:").lstrip("/")
    return FileSystem.from_uri(location.replace("s3a://", "s3://", 1))
