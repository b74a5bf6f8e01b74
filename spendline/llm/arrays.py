"""NumPy and Arrow helpers for code that runs inside tasks."""

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Work on words takes some twenty times their text. Where a slice has no fixed cost, it is small.
SMALL_SLICE_BYTES = 512 << 10


def mix64(values: np.ndarray) -> np.ndarray:
    """Scramble unsigned 64-bit numbers one to one, with the finaliser of SplitMix64."""
    values = (values ^ (values >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> 27)) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> 31)


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Where consecutive runs of these lengths start, followed by where the last one ends."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def lengths_to_run_ids(lengths: np.ndarray) -> np.ndarray:
    """For each element of consecutive runs of these lengths, the number of its run."""
    return np.repeat(np.arange(len(lengths)), lengths)


def concat_ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """The ranges of these starts and lengths, one after the other."""
    offsets = lengths_to_offsets(lengths)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], lengths)


def run_offsets(*columns: np.ndarray) -> np.ndarray:
    """Where the runs of equal rows start, followed by the number of rows."""
    is_edge = np.ones(len(columns[0]) + 1, bool)
    is_edge[1:-1] = np.logical_or.reduce(
        [column[1:] != column[:-1] for column in columns]
    )
    return np.flatnonzero(is_edge)


def run_sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """The sum of each run of values; 0 for an empty one."""
    return np.diff(
        np.concatenate([np.zeros(1, values.dtype), np.cumsum(values)])[offsets]
    )


def factorize(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The distinct values in order of appearance, and each value's place among them.

    Its hash table takes some hundred bytes per distinct value. Where most values differ, sort them.
    """
    encoded = pa.array(values).dictionary_encode()
    return encoded.dictionary.to_numpy(), encoded.indices.to_numpy()


def index_dtype(n_places: int) -> type:
    """The integer type for places in an array of this length: four bytes if that is enough."""
    return np.int32 if n_places <= np.iinfo(np.int32).max else np.int64


def _is_run_start(values: np.ndarray) -> np.ndarray:
    starts = np.ones(len(values), bool)
    starts[1:] = values[1:] != values[:-1]
    return starts


def sorted_distinct(values: np.ndarray) -> np.ndarray:
    """The distinct values in ascending order."""
    values = np.sort(values)
    return values[_is_run_start(values)]


def occurs_once(values: np.ndarray) -> np.ndarray:
    """For each value, whether no other equals it."""
    order = np.argsort(values)
    starts = _is_run_start(values[order])
    once = np.empty(len(values), bool)
    once[order] = starts & np.roll(starts, -1)
    return once


def factorize_hashes(hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The sorted distinct 64-bit hashes, each hash's place among them, and where each first is."""
    # Values sort much faster than places, and with its place in its last bits a hash hardly moves.
    mask = np.uint64((1 << len(hashes).bit_length()) - 1)
    order = hashes & ~mask
    order |= np.arange(len(hashes), dtype=np.uint64)
    order.sort()
    order = (order & mask).astype(index_dtype(len(hashes)))
    order = order[np.argsort(hashes[order], kind="stable")]
    hashes = hashes[order]
    is_first = _is_run_start(hashes)
    hashes = hashes[is_first]
    places = np.empty_like(order)
    places[order] = np.cumsum(is_first, dtype=order.dtype) - 1
    return hashes, places, order[is_first]


def index_in(values: np.ndarray, known: np.ndarray) -> np.ndarray:
    """The place of each value among the known ones, or -1."""
    return pc.index_in(pa.array(values), pa.array(known)).fill_null(-1).to_numpy()


def list_column(values: np.ndarray | pa.Array, offsets: Iterable[int]) -> pa.ListArray:
    """An Arrow column that holds one run of the values in each row."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def list_values(column: pa.ChunkedArray | pa.Array) -> np.ndarray:
    """The elements of all lists of a column."""
    return pc.list_flatten(column).to_numpy(zero_copy_only=False)


def list_lengths(column: pa.ChunkedArray | pa.Array) -> np.ndarray:
    """The length of each list of a column."""
    return pc.list_value_length(column).to_numpy()


def scaled_matrix(vectors: pa.ChunkedArray | pa.Array) -> np.ndarray:
    """Vectors of one length in double precision, scaled by powers of two to avoid overflow."""
    matrix = list_values(vectors).astype(np.float64).reshape(len(vectors), -1)
    return np.ldexp(matrix, -np.frexp(np.abs(matrix).max(axis=1, keepdims=True))[1])


def slice_text_batches(
    batches: Iterable[pa.RecordBatch], n_bytes: int = 2 << 20
) -> Iterator[pa.RecordBatch]:
    """The same rows in batches of about ``n_bytes`` of ``text``, which bounds a task's memory."""
    for batch in batches:
        sizes = pc.binary_length(batch["text"]).fill_null(0).to_numpy()
        edges = run_offsets(lengths_to_offsets(sizes)[:-1] // n_bytes)
        for start, end in zip(edges, edges[1:]):
            yield batch.slice(start, end - start)
        # Arrow and NumPy each keep the memory that they have freed, and can't use the other's.
        pa.default_memory_pool().release_unused()
        pa.system_memory_pool().release_unused()
