"""Direct file I/O from tasks, on storage shared by all executors."""

import posixpath
import re
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

import pyarrow as pa
from pyarrow import fs


def _resolve_filesystem(path: str) -> tuple[fs.FileSystem, str]:
    if re.match("(?!file:)[a-z][a-z0-9]*://", path):
        return fs.FileSystem.from_uri(re.sub("^s3[an]:", "s3:", path))
    return fs.LocalFileSystem(use_mmap=True), re.sub("^file:(//)?", "", path)


def open_file(path: str) -> pa.NativeFile:
    """Open a file for random-access reads. Files on a mounted file system are memory-mapped."""
    filesystem, resolved_path = _resolve_filesystem(path)
    return filesystem.open_input_file(resolved_path)


@contextmanager
def create_file(path: str) -> Iterator[pa.NativeFile]:
    """Write to a temporary file and rename it on success. A failed task leaves at most a hidden temporary file."""
    filesystem, resolved_path = _resolve_filesystem(path)
    parent_dir = posixpath.dirname(resolved_path)
    filesystem.create_dir(parent_dir)
    temp_path = f"{parent_dir}/.draft-{uuid.uuid4().hex}"
    with filesystem.open_output_stream(
        temp_path, compression=None, buffer_size=1 << 20
    ) as stream:
        yield stream
    filesystem.move(temp_path, resolved_path)
