"""Array helpers for the Arrow batches inside a task."""

from collections.abc import Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

Batches = Iterator[pa.RecordBatch]

_LOW_BYTE_MASKS = np.array([2 ** (8 * count) - 1 for count in range(9)], np.uint64)
_SHORT_WORD_BYTES = 32


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Where each of consecutive runs of these sizes starts, and where the last one ends."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def concat_ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """The numbers in each of the given ranges, one range after another."""
    bounds = sizes_to_offsets(sizes)
    return np.arange(bounds[-1]) + np.repeat(starts - bounds[:-1], sizes)


def run_start_mask(values: np.ndarray) -> np.ndarray:
    """Whether each value differs from the one before it."""
    starts = np.ones(len(values), bool)
    starts[1:] = values[1:] != values[:-1]
    return starts


def chunk_slices(sizes: np.ndarray, limit: int) -> Iterator[slice]:
    """Cut a sequence into slices whose sizes add up to ``limit`` at most, plus one item."""
    firsts = np.flatnonzero(run_start_mask(sizes_to_offsets(sizes)[:-1] // limit))
    return (slice(*ends) for ends in pairwise([*firsts.tolist(), len(sizes)]))


def split_batches(
    batches: Iterable[pa.RecordBatch], column: str = "text", limit: int = 2 * 2**20
) -> Batches:
    """The same rows in batches that hold about ``limit`` bytes of ``column``. No value is cut."""
    for batch in batches:
        for rows in chunk_slices(pc.binary_length(batch[column]).to_numpy(), limit):
            yield batch[rows]


def to_binary(values: np.ndarray, bounds: np.ndarray) -> pa.Array:
    """One binary value with the bytes of each run of ``values``."""
    offsets = pa.array(bounds * values.itemsize, pa.int32()).buffers()[1]
    data = pa.py_buffer(np.ascontiguousarray(values).view(np.uint8))
    return pa.Array.from_buffers(pa.binary(), len(bounds) - 1, [None, offsets, data])


def from_binary(
    column: pa.Array, dtype: np.dtype | type
) -> tuple[np.ndarray, np.ndarray]:
    """The values packed in a binary or string column, and the bounds of each row among them."""
    column = column.cast(pa.binary())
    if not len(column):
        return np.empty(0, dtype), np.zeros(1, np.int64)
    _, offsets, data = column.buffers()
    edges = np.frombuffer(offsets, np.int32, len(column) + 1, 4 * column.offset).astype(
        np.int64
    )
    values = np.frombuffer(data or b"", np.uint8)[edges[0] : edges[-1]].view(dtype)
    return values, (edges - edges[0]) // values.itemsize


def to_lists(values: np.ndarray | pa.Array, bounds: np.ndarray) -> pa.ListArray:
    """One list for each run of ``values``."""
    return pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), values)


def list_offsets(lists: pa.ListArray) -> np.ndarray:
    """The bounds of each list within ``lists.flatten()``."""
    return sizes_to_offsets(lists.value_lengths().to_numpy())


def split_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """The words of all texts, split at ASCII white space, and each text's bounds among them."""
    pieces = pc.ascii_split_whitespace(texts)
    words = pieces.flatten()
    bounds = list_offsets(pieces)
    filled = pc.binary_length(words).to_numpy() > 0
    return words.filter(filled), bounds - np.searchsorted(
        np.flatnonzero(~filled), bounds
    )


def splitmix64(values: np.ndarray) -> np.ndarray:
    """A one-to-one mixing of unsigned 64-bit values. The constants are those of SplitMix64."""
    values = (values ^ (values >> 30)) * 0xBF58476D1CE4E5B9
    values = (values ^ (values >> 27)) * 0x94D049BB133111EB
    return values ^ (values >> 31)


def hash_words(words: pa.Array) -> np.ndarray:
    """A 64-bit hash of each word. All short words are hashed together, eight bytes at a time."""
    data, bounds = from_binary(words, np.uint8)
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    eight_from = np.ndarray(len(data) + 1, "<u8", padded, strides=(1,))
    sizes = np.diff(bounds)
    hashes = splitmix64(sizes.astype(np.uint64))
    rows = np.arange(len(sizes))
    for done in range(0, _SHORT_WORD_BYTES, 8):
        left = sizes[rows] - done
        part = eight_from[bounds[rows] + done] & _LOW_BYTE_MASKS[np.minimum(left, 8)]
        hashes[rows] = splitmix64(hashes[rows] ^ part)
        rows = rows[left > 8]
    for row in rows:
        hashes[row] = xxhash.xxh3_64_intdigest(data[bounds[row] : bounds[row + 1]])
    return hashes
