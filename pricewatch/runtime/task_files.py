"""File I/O for Python tasks, addressed by ``Location.uri`` on mounted storage, HDFS or an object store."""

import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from urllib.parse import quote

import pyarrow as pa
from pyarrow import fs

PARTIAL_SUFFIX = ".partial"


def resolve_uri(uri: str) -> tuple[fs.FileSystem, str]:
    """Resolve a Hadoop-formatted URI to a PyArrow file system and a path within it."""
    return fs.FileSystem.from_uri(quote(uri, safe=":/@").replace("s3a://", "s3://"))


def open_file(uri: str) -> pa.NativeFile:
    """Open an input stream of a file's raw bytes, without decompression."""
    file_system, path = resolve_uri(uri)
    return file_system.open_input_stream(path, compression=None)


@contextmanager
def whole_file(folder_uri: str, name: str) -> Iterator[pa.NativeFile]:
    """Yield an output stream whose file is committed atomically on success, so task retries are safe."""
    if "/" in name or name in ("", ".", ".."):
        raise ValueError(f"Not a plain file name: {name!r}")
    file_system, folder_path = resolve_uri(folder_uri)
    temp_path = f"{folder_path}/.{uuid.uuid4().hex}{PARTIAL_SUFFIX}"
    with file_system.open_output_stream(
        temp_path, compression=None, buffer_size=1 << 16
    ) as stream:
        yield stream
    file_system.move(temp_path, f"{folder_path}/{name}")
