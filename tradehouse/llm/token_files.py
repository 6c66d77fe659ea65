"""Read and write token ids as compact binary files sorted by ``doc_id``.

Each id is replaced by its frequency rank in the corpus, so most fit in one byte. Ranks are
encoded as in Lemire, Kurz and Rupp, "Stream VByte" (2018): one to four data bytes per rank, plus
a separate stream of control bytes, each holding the lengths of four ranks.

The output directory contains:

- ``ranks``, a Parquet table mapping each ``rank`` to its token ``id`` and ``count``;
- ``manifest``, a Parquet table listing each ``shard`` with its ``file``, ``n_documents`` and
  ``n_tokens``;
- ``shards/*.bin``, each consisting of ``MAGIC`` followed by blocks. A block is a
  ``BLOCK_HEADER``, one ``DOCUMENT_DTYPE`` record per document, the control bytes and the data
  bytes. Numbers are little-endian.
"""

import re
import struct
from collections.abc import Iterator
from functools import partial
from itertools import chain, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.fs
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from tradehouse.llm.batches import (
    Batches,
    sizes_to_offsets,
    list_offsets,
    chunk_slices,
    split_batches,
    to_binary,
)
from tradehouse.llm.steps import store
from tradehouse.llm.text import valid_utf8_text
from tradehouse.llm.tokenizer import BATCH_BYTES, Tokenizer
from tradehouse.sources import filesystem

MAGIC = b"RANKSVB1"
#: Struct format for a block's document count and data byte count.
BLOCK_HEADER = "<IQ"
DOCUMENT_DTYPE = np.dtype([("doc_id", "<i8"), ("id_is_null", "?"), ("n_tokens", "<u4")])
TOKENS_PER_BLOCK = 2**18

_MANIFEST_SCHEMA = "shard int, file string, n_documents long, n_tokens long"
_LENGTHS = (np.arange(256)[:, None] >> np.arange(0, 8, 2) & 3) + 1
#: For each control byte, a mask of which of its four values' 16 bytes are stored.
_IS_STORED = (np.arange(4) < _LENGTHS[:, :, None]).reshape(256, 16)


def pack(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Encode uint32 values as control and data bytes, zero-padding to a multiple of four values."""
    quads = np.pad(values.astype("<u4"), (0, -len(values) % 4)).reshape(-1, 4)
    codes = (quads >= 2**8).view(np.uint8) + (quads >= 2**16) + (quads >= 2**24)
    control = codes[:, 0] | codes[:, 1] << 2 | codes[:, 2] << 4 | codes[:, 3] << 6
    return control, quads.view(np.uint8).take(_stored_byte_indices(control))


def unpack(control: np.ndarray, data: np.ndarray, count: int) -> np.ndarray:
    """Decode the first ``count`` values from Stream VByte control and data bytes."""
    buffer = np.zeros(16 * len(control), np.uint8)
    buffer[_stored_byte_indices(control)] = data
    return buffer.view("<u4")[:count]


def write_token_files(docs: DataFrame, path: str, definition: str, end_id: int) -> None:
    """Tokenize each full text, append ``end_id``, and write the ids to a new directory at ``path``.

    The directory must be accessible to all executors. Each task attempt writes its own file and
    Spark commits the manifest last, so orphaned files from a lost executor are never read.

    A null text yields only ``end_id``. Duplicate rows are preserved, a null ``doc_id`` sorts
    first, and ties on ``doc_id`` are broken by the encoded tokens. Empty input produces no shards.
    """
    spark = docs.sparkSession
    texts = docs.select(col("doc_id").cast("long"), valid_utf8_text())
    id_count = max(end_id, *Tokenizer(definition).library.get_vocab().values()) + 1
    id_type = np.min_scalar_type(id_count)
    encode = partial(_encode, definition, end_id, id_type)
    encoded = store(texts.mapInArrow(encode, "doc_id long, n_tokens long, ids binary"))

    # Safe to collect to the driver: at most one row per vocabulary id.
    frequencies = (
        encoded.mapInArrow(
            partial(_count_ids, id_count, id_type), "id long, count long"
        )
        .groupBy("id")
        .agg(F.sum("count").alias("count"))
        .toArrow()
        .sort_by([("count", "descending"), ("id", "ascending")])
    )
    ranks = np.arange(len(frequencies))
    ranks_df = spark.createDataFrame(frequencies.append_column("rank", pa.array(ranks)))
    ranks_df.coalesce(1).write.parquet(f"{path}/ranks")
    rank_of = np.zeros(id_count, np.uint32)
    rank_of[frequencies["id"].to_numpy()] = ranks

    filesystem.make_folder(spark, f"{path}/shards")
    write_shard = partial(
        _write_shard, filesystem.to_uri(spark, path), rank_of, id_type
    )
    sorted_docs = encoded.repartitionByRange("doc_id").sortWithinPartitions(
        "doc_id", "ids"
    )
    sorted_docs.mapInArrow(write_shard, _MANIFEST_SCHEMA).write.parquet(
        f"{path}/manifest"
    )


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """Read each document's ``doc_id``, ``start`` (global token offset), ``n_tokens`` and ``ids``.

    ``ids`` holds little-endian uint32 values that can be read with ``numpy.frombuffer``.
    """
    root = filesystem.to_uri(spark, path)

    def read_partition(batches: Batches) -> Batches:
        for shard in chain.from_iterable(batch.to_pylist() for batch in batches):
            start = shard["start"]
            for documents, ranks in read_shard(f"{root}/{shard['file']}"):
                offsets = sizes_to_offsets(documents["n_tokens"])
                is_null = documents["id_is_null"].copy()
                columns = {
                    "doc_id": pa.array(documents["doc_id"].copy(), mask=is_null),
                    "start": start + offsets[:-1],
                    "n_tokens": np.diff(offsets),
                    "ids": to_binary(rank_to_id.take(ranks), offsets),
                }
                yield pa.record_batch(columns)
                start += offsets[-1]
            if start != shard["start"] + shard["n_tokens"]:
                raise ValueError(
                    f"{shard['file']} does not hold what the manifest lists"
                )

    ranks_table = spark.read.parquet(f"{path}/ranks").toArrow().sort_by("rank")
    rank_to_id = ranks_table["id"].to_numpy().astype("<u4")
    manifest = spark.read.schema(_MANIFEST_SCHEMA).parquet(f"{path}/manifest")
    start_offset = F.sum("n_tokens").over(Window.orderBy("shard")) - col("n_tokens")
    return (
        manifest.withColumn("start", start_offset)
        .repartitionById(max(manifest.count(), 1), "shard")
        .mapInArrow(
            read_partition, "doc_id long, start long, n_tokens long, ids binary"
        )
    )


def read_shard(path: str) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the ``DOCUMENT_DTYPE`` records and token ranks for each block in a shard file."""
    fs, fs_path = _resolve_filesystem(path)
    with fs.open_input_stream(fs_path) as stream:
        if stream.read(len(MAGIC)) != MAGIC:
            raise ValueError(f"{path} is not a token file")
        while header := stream.read(struct.calcsize(BLOCK_HEADER)):
            n_documents, n_bytes = struct.unpack(BLOCK_HEADER, header)
            documents = np.frombuffer(
                stream.read(n_documents * DOCUMENT_DTYPE.itemsize), DOCUMENT_DTYPE
            )
            count = int(documents["n_tokens"].sum())
            control = np.frombuffer(stream.read(-(-count // 4)), np.uint8)
            yield documents, unpack(
                control, np.frombuffer(stream.read(n_bytes), np.uint8), count
            )


def _resolve_filesystem(uri: str) -> tuple[pyarrow.fs.FileSystem, str]:
    """Resolve a Hadoop URI to an Arrow filesystem and path, mapping ``s3a:`` to Arrow's ``s3:``."""
    return pyarrow.fs.FileSystem.from_uri(re.sub("^s3a:", "s3:", uri))


def _stored_byte_indices(control: np.ndarray) -> np.ndarray:
    return np.flatnonzero(_IS_STORED.take(control, axis=0))


def _encode(
    definition: str, end_id: int, id_type: np.dtype, batches: Batches
) -> Batches:
    """Tokenize each document, keeping the ids zstd-compressed until their frequencies are known."""
    tokenizer = Tokenizer(definition)
    compress = zstandard.ZstdCompressor(level=1).compress
    for batch in split_batches(batches, limit=BATCH_BYTES):
        for rows, id_lists in tokenizer.encode(batch["text"]):
            offsets = list_offsets(id_lists)
            ids = np.insert(
                id_lists.flatten().to_numpy().astype(id_type), offsets[1:], end_id
            )
            offsets += np.arange(len(offsets))
            compressed = [compress(ids[start:end]) for start, end in pairwise(offsets)]
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"][rows],
                    "n_tokens": np.diff(offsets),
                    "ids": compressed,
                }
            )


def _iter_blocks(
    id_type: np.dtype, batches: Batches
) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
    decompress = zstandard.ZstdDecompressor().decompress
    for batch in batches:
        for rows in chunk_slices(batch["n_tokens"].to_numpy(), TOKENS_PER_BLOCK):
            id_bytes = b"".join(map(decompress, batch["ids"][rows].to_pylist()))
            yield batch[rows], np.frombuffer(id_bytes, id_type)


def _count_ids(id_count: int, id_type: np.dtype, batches: Batches) -> Batches:
    counts = np.zeros(id_count, np.int64)
    for _, ids in _iter_blocks(id_type, batches):
        counts += np.bincount(ids, minlength=id_count)
    yield pa.record_batch({"id": np.flatnonzero(counts), "count": counts[counts > 0]})


def _write_shard(
    root: str, rank_of: np.ndarray, id_type: np.dtype, batches: Batches
) -> Batches:
    blocks = _iter_blocks(id_type, batches)
    if (first_block := next(blocks, None)) is None:
        return
    context = TaskContext.get()
    file = f"shards/{context.partitionId():06d}-{context.taskAttemptId()}.bin"
    fs, fs_path = _resolve_filesystem(f"{root}/{file}")
    n_documents = n_tokens = 0
    with fs.open_output_stream(fs_path) as stream:
        stream.write(MAGIC)
        for block, ids in chain([first_block], blocks):
            documents = np.empty(len(block), DOCUMENT_DTYPE)
            documents["doc_id"] = block["doc_id"].fill_null(0)
            documents["id_is_null"] = block["doc_id"].is_null()
            documents["n_tokens"] = block["n_tokens"]
            control, data = pack(rank_of.take(ids))
            header = struct.pack(BLOCK_HEADER, len(block), len(data))
            stream.write(b"".join([header, documents.tobytes(), control, data]))
            n_documents, n_tokens = n_documents + len(block), n_tokens + len(ids)
    shard_id = pa.array([context.partitionId()], pa.int32())
    yield pa.record_batch(
        {
            "shard": shard_id,
            "file": [file],
            "n_documents": [n_documents],
            "n_tokens": [n_tokens],
        }
    )
