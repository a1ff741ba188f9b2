"""List and read a directory tree inside Spark tasks.

Spark's built-in file source is unsuitable: it holds the full listing in one process and skips
empty files and names starting with a dot or an underscore, all of which must be validated.
"""

from __future__ import annotations

import sys
from collections import deque
from collections.abc import Iterator

import pyarrow as pa
from pyarrow import fs
from pyspark import cloudpickle

from tillbook.storage.files import locate

# Pickle these functions by value so executors don't need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

ENTRY_SCHEMA = "file_path string, modified_at timestamp, size bigint"
FILE_SCHEMA = "file_path string, modified_at timestamp, content binary"

# Maximum folders a task lists per starting folder. The rest are returned for redistribution.
FOLDERS_PER_START = 256

_BYTES_PER_BATCH = 16 * 2**20
_PATH_AND_MTIME_FIELDS = [
    ("file_path", pa.string()),
    ("modified_at", pa.timestamp("us", "UTC")),
]


def list_folders(
    root: str, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """List each ``file_path`` folder as `ENTRY_SCHEMA` rows. Unvisited folders have a null size."""
    filesystem, base_path = locate(root)
    schema = pa.schema([*_PATH_AND_MTIME_FIELDS, ("size", pa.int64())])
    for batch in batches:
        for start_folder in batch["file_path"].to_pylist():
            queue, entries = deque([start_folder]), []
            for _ in range(FOLDERS_PER_START):
                if not queue:
                    break
                folder = queue.popleft()
                selector = fs.FileSelector(
                    f"{base_path}/{folder}", allow_not_found=True
                )
                for entry in filesystem.get_file_info(selector):
                    if entry.type == fs.FileType.Directory:
                        queue.append(f"{folder}{entry.base_name}/")
                    elif entry.is_file:
                        entries.append(
                            (folder + entry.base_name, _mtime_micros(entry), entry.size)
                        )
            entries += [(folder, None, None) for folder in queue]
            yield pa.RecordBatch.from_struct_array(pa.array(entries, pa.struct(schema)))


def read_files(
    root: str, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Read listed files into `FILE_SCHEMA` rows, skipping any deleted or modified since listing."""
    filesystem, base_path = locate(root)
    struct_type = pa.struct([*_PATH_AND_MTIME_FIELDS, ("content", pa.binary())])
    files, buffered_bytes = [], 0
    for batch in batches:
        columns = (
            batch["file_path"],
            batch["modified_at"].cast(pa.int64()),
            batch["size"],
        )
        for path, mtime, size in zip(*(column.to_pylist() for column in columns)):
            try:
                with filesystem.open_input_file(f"{base_path}/{path}") as file:
                    content = file.read()
            except FileNotFoundError:
                continue
            if (
                _mtime_micros(filesystem.get_file_info(f"{base_path}/{path}")),
                len(content),
            ) == (mtime, size):
                files.append((path, mtime, content))
                buffered_bytes += size
            if buffered_bytes >= _BYTES_PER_BATCH:
                yield pa.RecordBatch.from_struct_array(pa.array(files, struct_type))
                files, buffered_bytes = [], 0
    yield pa.RecordBatch.from_struct_array(pa.array(files, struct_type))


def _mtime_micros(entry: fs.FileInfo) -> int:
    return (entry.mtime_ns or 0) // 1000
