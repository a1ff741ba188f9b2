"""Write and memory-map files directly from Spark tasks, on local or remote filesystems."""

from __future__ import annotations

import os
import posixpath
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

import pyarrow as pa
from pyarrow import fs
from pyspark import SparkFiles

from tillbook.storage.files import locate


@contextmanager
def create(path: str) -> Iterator[pa.NativeFile]:
    """Write a file atomically, by writing to a temporary file and renaming it on success.

    A failed task leaves a hidden temporary file, which readers ignore. A retry starts from scratch.
    """
    filesystem, target = locate(path)
    folder = posixpath.dirname(target)
    temp_path = f"{folder}/.{uuid.uuid4().hex}.draft"
    filesystem.create_dir(folder)
    with filesystem.open_output_stream(
        temp_path, compression=None, buffer_size=2**20
    ) as file:
        yield file
    filesystem.move(temp_path, target)


def map_file(path: str) -> pa.Buffer:
    """Memory-map a file so that all workers on a machine share its pages.

    A remote file is first downloaded, once per executor, to the `SparkFiles` root directory.
    That copy is only a cache: a new executor downloads its own.
    """
    filesystem, target = locate(path)
    if not isinstance(filesystem, fs.LocalFileSystem):
        key = uuid.uuid5(
            uuid.NAMESPACE_URL, f"{path}@{filesystem.get_file_info(target).mtime_ns}"
        )
        source = target
        target = f"{SparkFiles.getRootDirectory()}/{key}"
        if not os.path.exists(target):
            with filesystem.open_input_file(source) as remote_file, create(
                target
            ) as local_file:
                local_file.write(remote_file.read_buffer())
    with pa.memory_map(target) as file:
        return file.read_buffer()
