"""Read and write a corpus as Huffman-coded token ids, sorted by document id.

A folder contains ``tokens-*.huff`` files and a Parquet ``manifest`` that lists them in order. Each
file can be decoded independently, starting at any block. File layout (integers are little-endian):

====================  ==========================================================================
codes                 concatenated token ids of all documents, in blocks of a fixed token count
checkpoints           int64 per block: its starting bit offset
document ids          int64 per document; null ids come first and are written as 0
document lengths      int64 per document: its token count
code lengths          uint8 per vocabulary id; these define the canonical Huffman code
trailer               see `_Trailer`
====================  ==========================================================================
"""

from __future__ import annotations

import struct
from collections.abc import Iterable, Iterator
from itertools import chain
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillbook.llm.arrays import (
    to_binary_array,
    bounds_from_counts,
    to_byte_array,
    chunk_by_size,
)
from tillbook.llm.files import create
from tillbook.llm.huffman import WORD, WORD_BITS, HuffmanCode, code_lengths
from tillbook.llm.tokenizing import Encoder
from tillbook.storage import paths
from tillbook.storage.files import open_file
from tillbook.storage.scratch import ScratchSpace

IDS_PER_BLOCK = 512

# Number of token ids a task encodes or decodes per batch, as a multiple of the block size.
_ENCODE_BATCH_SIZE = 128 * IDS_PER_BLOCK
_DECODE_BATCH_SIZE = 4000 * IDS_PER_BLOCK

_MAGIC = b"TOKHUFF1"
_TRAILER_FORMAT = "<6q8s"
_TRAILER_BYTES = struct.calcsize(_TRAILER_FORMAT)
_MANIFEST_SCHEMA = "file string, n_documents long, n_tokens long"


class _Trailer(NamedTuple):
    code_bytes: int
    blocks: int
    block_ids: int
    documents: int
    documents_without_id: int
    vocabulary: int
    magic: bytes = _MAGIC


def write_token_files(
    docs_df: DataFrame,
    folder: str,
    tokenizer_file: str,
    end_id: int,
    max_code_bits: int = 18,
    ids_per_file: int = 2**25,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> None:
    """Tokenise `docs_df`, which must have integer ids, and write it to a new `folder`.

    A single Huffman code is built from corpus-wide token frequencies. Each document ends with
    `end_id`, the only token for null or empty text. Documents can span blocks but never files.
    Rows are not deduplicated. Null ids sort first, and ties are broken by a checksum of the
    tokens. Other columns are ignored, and empty input produces an empty manifest. The manifest
    is written last, so partial output from an interrupted job can't be read as complete.
    """
    spark = docs_df.sparkSession
    if paths.list_folder(spark, folder):
        raise FileExistsError(folder)
    folder = paths.qualify_path(spark, folder)
    encoder = Encoder(tokenizer_file, end_id)
    id_type = encoder.id_type
    docs_df = docs_df.select(F.col(id_column).cast("long"), text_column).toDF(
        "doc_id", "text"
    )
    with ScratchSpace(spark, "tokens") as scratch:
        tokens_df = scratch.keep(
            encoder.encode(docs_df).drop("text"), compression="zstd"
        )
        counts = _count_ids(tokens_df, id_type, encoder.id_count)
        lengths = code_lengths(counts, max_code_bits)

        def write_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            if (first_batch := next(batches, None)) is not None:
                file_name = f"tokens-{TaskContext.get().partitionId():08d}.huff"
                with create(f"{folder}/{file_name}") as file:
                    doc_lengths = _write_documents(
                        file,
                        chain([first_batch], batches),
                        HuffmanCode(lengths),
                        id_type,
                    )
                entry = {
                    "file": file_name,
                    "n_documents": len(doc_lengths),
                    "n_tokens": int(doc_lengths.sum()),
                }
                yield pa.RecordBatch.from_pylist([entry])

        num_partitions = max(
            int(counts.sum()) // ids_per_file + 1, spark.sparkContext.defaultParallelism
        )
        sort_keys = ["doc_id", F.crc32("ids")]
        sorted_df = tokens_df.repartitionByRange(
            num_partitions, *sort_keys
        ).sortWithinPartitions(*sort_keys)
        manifest_df = sorted_df.mapInArrow(write_partition, _MANIFEST_SCHEMA)
        start_offset = F.sum("n_tokens").over(Window.orderBy("file")) - F.col(
            "n_tokens"
        )
        manifest_df.withColumn("start", start_offset).write.parquet(
            paths.join(folder, "manifest")
        )


def read_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """Return one row per document in `folder`: ``doc_id``, ``start``, ``n_tokens`` and ``ids``.

    ``start`` is the document's token offset in the corpus, and ``ids`` holds its token ids as
    little-endian 32-bit integers.
    """
    folder = paths.qualify_path(spark, folder)
    manifest_df = spark.read.schema(f"{_MANIFEST_SCHEMA}, start long").parquet(
        paths.join(folder, "manifest")
    )

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for entry in chain.from_iterable(batch.to_pylist() for batch in batches):
            with open_file(f"{folder}/{entry['file']}") as file:
                yield from TokenFile(file).documents(entry["start"])

    partitioned_df = manifest_df.repartitionByRange(max(manifest_df.count(), 1), "file")
    return partitioned_df.mapInArrow(
        read_partition, "doc_id long, start long, n_tokens long, ids binary"
    )


class TokenFile:
    """Random-access reader for an open token file."""

    def __init__(self, file: pa.NativeFile):
        trailer_bytes = file.read_at(
            _TRAILER_BYTES, max(file.size() - _TRAILER_BYTES, 0)
        )
        if not trailer_bytes.endswith(_MAGIC):
            raise ValueError("not a token file, or one that was cut short")
        self._file = file
        self._trailer = trailer = _Trailer(
            *struct.unpack(_TRAILER_FORMAT, trailer_bytes)
        )
        file.seek(trailer.code_bytes)
        checkpoints, doc_ids, self._sizes = (
            np.frombuffer(file.read(8 * count), "<i8")
            for count in (trailer.blocks, trailer.documents, trailer.documents)
        )
        self._checkpoints = np.append(checkpoints, 8 * trailer.code_bytes)
        null_mask = np.arange(trailer.documents) < trailer.documents_without_id
        self._doc_ids = pa.array(doc_ids, mask=null_mask)
        self._code = HuffmanCode(np.frombuffer(file.read(trailer.vocabulary), np.uint8))

    def ids(self, start: int, stop: int) -> np.ndarray:
        """Return the token ids in ``[start, stop)``, reading only the blocks that contain them."""
        ids_per_block = self._trailer.block_ids
        bit_offsets = self._checkpoints[
            start // ids_per_block : -(-stop // ids_per_block) + 1
        ]
        first_word = bit_offsets[0] // WORD_BITS
        stop_word = -(-bit_offsets[-1] // WORD_BITS)
        self._file.seek(first_word * WORD.itemsize)
        data = self._file.read((stop_word - first_word) * WORD.itemsize)
        ids = self._code.decode(
            data, bit_offsets[:-1] - first_word * WORD_BITS, ids_per_block
        )
        return ids[start % ids_per_block :][: stop - start]

    def documents(self, base_offset: int = 0) -> Iterator[pa.RecordBatch]:
        """Yield all documents in order, in batches of bounded size."""
        doc_offsets = bounds_from_counts(self._sizes)
        for start, stop in chunk_by_size(self._sizes, _DECODE_BATCH_SIZE):
            bounds = doc_offsets[start : stop + 1]
            ids = self.ids(bounds[0], bounds[-1]).astype("<u4", copy=False)
            yield pa.record_batch(
                {
                    "doc_id": self._doc_ids[start:stop],
                    "start": base_offset + bounds[:-1],
                    "n_tokens": self._sizes[start:stop],
                    "ids": to_binary_array(ids, bounds - bounds[0]).cast(pa.binary()),
                }
            )


def _count_ids(tokens_df: DataFrame, id_type: np.dtype, vocab_size: int) -> np.ndarray:
    """Count occurrences of each token id, holding at most one counter per id in any process."""

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        partial_counts = np.zeros(vocab_size, np.int64)
        for ids in _iter_block_aligned_chunks(
            to_byte_array(batch["ids"])[0].view(id_type) for batch in batches
        ):
            partial_counts += np.bincount(ids, minlength=vocab_size)
        yield pa.record_batch(
            {
                "id": np.flatnonzero(partial_counts),
                "seen": partial_counts[partial_counts > 0],
            }
        )

    totals_df = (
        tokens_df.select("ids")
        .mapInArrow(count_partition, "id long, seen long")
        .groupBy("id")
        .sum("seen")
    )
    ids, totals = (column.to_numpy() for column in totals_df.toArrow().columns)
    counts = np.zeros(vocab_size, np.int64)
    counts[ids] = totals
    return counts


def _iter_block_aligned_chunks(arrays: Iterable[np.ndarray]) -> Iterator[np.ndarray]:
    """Rebatch token ids into block-aligned chunks. Only the last may end in a partial block."""
    buffer = np.empty(0, np.uint8)
    for ids in arrays:
        buffer = np.concatenate([buffer, ids])
        while len(buffer) >= _ENCODE_BATCH_SIZE:
            yield buffer[:_ENCODE_BATCH_SIZE]
            buffer = buffer[_ENCODE_BATCH_SIZE:]
    if len(buffer):
        yield buffer


def _write_documents(
    file: pa.NativeFile,
    batches: Iterable[pa.RecordBatch],
    code: HuffmanCode,
    id_type: np.dtype,
) -> np.ndarray:
    """Stream the documents into `file` and return their token counts."""
    doc_ids, doc_lengths, checkpoints = [], [], []

    def unpack_batch(batch: pa.RecordBatch) -> np.ndarray:
        doc_ids.extend(batch["doc_id"].to_pylist())
        doc_lengths.extend(batch["n_tokens"].to_pylist())
        return to_byte_array(batch["ids"])[0].view(id_type)

    for ids in _iter_block_aligned_chunks(map(unpack_batch, batches)):
        data, bit_offsets = code.encode(ids, IDS_PER_BLOCK)
        checkpoints.extend((8 * file.tell() + bit_offsets).tolist())
        file.write(data)
    trailer = _Trailer(
        file.tell(),
        len(checkpoints),
        IDS_PER_BLOCK,
        len(doc_lengths),
        doc_ids.count(None),
        len(code.lengths),
    )
    for section in (checkpoints, [doc_id or 0 for doc_id in doc_ids], doc_lengths):
        file.write(np.array(section, "<i8").tobytes())
    file.write(code.lengths.tobytes() + struct.pack(_TRAILER_FORMAT, *trailer))
    return np.array(doc_lengths)
