"""Helpers to convert Arrow batches to flat NumPy arrays and run UDFs on size-limited slices."""

from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import arrow_udf

# Kernels need working memory of roughly a dozen times their input size.
SLICE_BYTES, BATCH_BYTES = 2_500_000, 4_000_000


def _iter_slices(arrays: Sequence[pa.Array]) -> Iterator[Sequence[pa.Array]]:
    mid = len(arrays[0]) // 2
    if not mid or sum(array.nbytes for array in arrays) <= SLICE_BYTES:
        yield arrays
    else:
        yield from _iter_slices([array[:mid] for array in arrays])
        yield from _iter_slices([array[mid:] for array in arrays])


def make_batch_udf(
    kernel: Callable[..., pa.Array], return_type: str
) -> Callable[..., Column]:
    """Create an Arrow UDF that calls `kernel` on slices of whole rows, a few megabytes each.

    Spark buffers several copies of each Arrow batch off-heap, so this also caps the session's
    maximum Arrow batch size at `BATCH_BYTES`.
    """
    spark = SparkSession.active()
    if spark._jconf.arrowMaxBytesPerBatch() > BATCH_BYTES:
        spark.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", BATCH_BYTES)

    def run_kernel(*arrays: pa.Array) -> pa.Array:
        result = pa.concat_arrays(
            [kernel(*batch_slice) for batch_slice in _iter_slices(arrays)]
        )
        # Python workers are reused across tasks and would otherwise retain memory the JVM needs.
        pa.default_memory_pool().release_unused()
        return result

    return arrow_udf(run_kernel, return_type)


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert run lengths to start offsets, followed by the end offset of the last run."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def lengths_to_parent_indices(lengths: np.ndarray) -> np.ndarray:
    """Convert run lengths to the index of the run that each element belongs to."""
    return np.repeat(np.arange(len(lengths)), lengths)


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges with the given starts and lengths."""
    offsets = lengths_to_offsets(lengths)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], lengths)


def run_start_mask(values: np.ndarray) -> np.ndarray:
    """Return a boolean mask marking the first element of each run of equal values."""
    is_start = np.ones(len(values), bool)
    is_start[1:] = values[1:] != values[:-1]
    return is_start


def flatten_bytes(strings: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return a flat byte view of a string or binary array, and its value offsets."""
    strings = strings.cast(pa.large_binary())
    _, offset_buffer, data = strings.buffers()
    offsets = np.frombuffer(
        offset_buffer, np.int64, len(strings) + 1, 8 * strings.offset
    )
    return np.frombuffer(data, np.uint8)[offsets[0] : offsets[-1]], offsets - offsets[0]


def to_binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """View `data` as an Arrow binary array, split at the given byte offsets."""
    buffers = [
        None,
        pa.py_buffer(np.ascontiguousarray(offsets, np.int64)),
        pa.py_buffer(data),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def flatten_lists(lists: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Return the flattened values and offsets of a list array. Null lists are treated as empty."""
    return lists.flatten(), lengths_to_offsets(
        lists.value_lengths().fill_null(0).to_numpy()
    )


def to_list_array(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.Array:
    """View `values` as an Arrow list array, split at the given offsets."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def to_struct_array(**fields: np.ndarray | pa.Array) -> pa.Array:
    """Zip equal-length arrays into a struct array."""
    return pa.StructArray.from_arrays(list(fields.values()), list(fields))


def distinct(values: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Dictionary-encode `values`, returning the distinct values and each input's index in them."""
    encoded = values.dictionary_encode()
    return encoded.dictionary, encoded.indices.to_numpy()
