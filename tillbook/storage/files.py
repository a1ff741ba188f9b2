"""PyArrow access to mounted, HDFS or object store files from the driver or executors."""

from __future__ import annotations

import re
import sys

import pyarrow as pa
from pyarrow import fs
from pyspark import cloudpickle

# Pickle this module by value so executors don't need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def locate(path: str) -> tuple[fs.FileSystem, str]:
    """Resolve a Spark-style path to a PyArrow file system and the path within it."""
    scheme = re.match(r"(\w+):/", path)
    if not scheme or scheme[1] == "file":
        return fs.LocalFileSystem(), re.sub("^file:/+", "/", path)
    return fs.FileSystem.from_uri(re.sub("^s3a:", "s3:", path))


def open_file(path: str) -> pa.NativeFile:
    """Open a file for random-access reads."""
    file_system, file_path = locate(path)
    return file_system.open_input_file(file_path)
