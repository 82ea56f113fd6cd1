"""Run NumPy code over Arrow batches of text, one slice at a time to keep intermediate arrays small."""

import ctypes
import sys
from collections.abc import Callable, Iterator, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

SLICE_BYTES = 2**18

# Larger slice size for operations that save work by processing each distinct word only once.
VOCABULARY_BYTES = 4 * 2**20

# Spark's default is 64 MB. A task holds several off-heap copies of each batch across the JVM and Python, and
# the C allocator retains freed blocks of that size for every thread that has allocated one.
BATCH_BYTES = 2**19
BATCH_BYTES_CONFIG_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"


def slice_by_bytes(texts: pa.Array, target_bytes: int = SLICE_BYTES) -> list[slice]:
    """Return contiguous slices of about `target_bytes` each, without splitting any individual text."""
    lengths = pc.binary_length(texts).to_numpy()
    split_points = (
        np.flatnonzero(np.diff(lengths_to_offsets(lengths)[:-1] // target_bytes)) + 1
    )
    return [
        slice(start, end)
        for start, end in pairwise([0, *split_points.tolist(), len(texts)])
        if start < end
    ]


def group_batches[T: (pa.Array, pa.RecordBatch)](
    batches: Iterator[T], min_bytes: int
) -> Iterator[list[T]]:
    """Group consecutive batches into lists of at least `min_bytes`. The last group may be smaller."""
    buffer = []
    for batch in batches:
        buffer.append(batch)
        if sum(buffered.nbytes for buffered in buffer) >= min_bytes:
            yield buffer
            buffer = []
    if buffer:
        yield buffer


def map_batches(
    df: DataFrame, func: Callable[[Iterator], Iterator], schema: StructType | str
) -> DataFrame:
    """Run `mapInArrow` over text rows with a limited batch size, releasing unused memory after each partition."""
    _limit_arrow_batch_size(df.sparkSession)

    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield from func(batches)
        _release_memory()

    return df.mapInArrow(apply, schema)


def _release_memory() -> None:
    """Release unused memory. Python workers are reused across tasks and would retain each allocator's peak usage."""
    pa.default_memory_pool().release_unused()
    if sys.platform == "linux" and hasattr(libc := ctypes.CDLL(None), "malloc_trim"):
        libc.malloc_trim(0)


def _limit_arrow_batch_size(spark: SparkSession) -> None:
    """Set the Arrow batch size limit unless the user has already configured it.

    The setting is read at execution time, so it must remain set on the session.
    """
    if spark.conf.get(BATCH_BYTES_CONFIG_KEY, None) is None:
        spark.conf.set(BATCH_BYTES_CONFIG_KEY, str(BATCH_BYTES))


def map_texts(
    func: Callable[[pa.Array], pa.Array],
    texts: Column,
    return_type: str,
    target_bytes: int = SLICE_BYTES,
) -> Column:
    """Apply `func` as an Arrow UDF to a non-null text column, in slices of about `target_bytes`."""
    _limit_arrow_batch_size(SparkSession.active())

    def apply(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in map(pa.concat_arrays, group_batches(batches, target_bytes)):
            yield from (
                func(batch[row_slice])
                for row_slice in slice_by_bytes(batch, target_bytes)
            )
        _release_memory()

    return arrow_udf(apply, return_type)(texts)


def flat_map_rows(
    df: DataFrame,
    func: Callable[[pa.RecordBatch], tuple],
    passthrough_columns: Sequence[str],
    added_schema: str,
) -> DataFrame:
    """Map each input row to zero or more output rows. The `text` column must be non-null.

    `func` returns the source row index of each output row, followed by the columns defined in `added_schema`.
    """
    schema = StructType(
        [
            *(df.schema[name] for name in passthrough_columns),
            *StructType.fromDDL(added_schema),
        ]
    )
    arrow_schema = to_arrow_schema(schema)

    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row_slice in slice_by_bytes(batch["text"]):
                source_indices, *added_arrays = func(batch[row_slice])
                passthrough_arrays = [
                    batch[name][row_slice].take(source_indices)
                    for name in passthrough_columns
                ]
                yield pa.RecordBatch.from_arrays(
                    [*passthrough_arrays, *added_arrays], schema=arrow_schema
                )

    return map_batches(df, apply, schema)


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert segment lengths to start offsets, followed by the total length."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate `range(start, start + length)` for each (start, length) pair."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def offsets_to_segment_ids(offsets: np.ndarray) -> np.ndarray:
    """Return the segment index of each element, for segments delimited by `offsets`."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def sum_segments(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sum the integer values in each segment. Empty segments sum to 0."""
    return np.diff(lengths_to_offsets(values)[offsets])


def to_list_array(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow list array with one list per segment."""
    return pa.ListArray.from_arrays(offsets.astype(np.int32), values)


def to_struct_array(**fields: np.ndarray | pa.Array) -> pa.Array:
    """Build an Arrow struct array from the given fields."""
    return pa.StructArray.from_arrays(list(fields.values()), list(fields))


def to_utf8_buffers(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return a zero-copy view of the UTF-8 bytes of non-null `texts`, and their offsets into that view."""
    texts = texts.cast(pa.large_binary())
    _, offsets_buffer, data = texts.buffers()
    offsets = np.frombuffer(offsets_buffer, np.int64, len(texts) + 1, texts.offset * 8)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def from_utf8_buffers(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow string array from UTF-8 bytes and offsets. Inverse of `to_utf8_buffers`."""
    return pa.StringArray.from_buffers(
        len(offsets) - 1, pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(data)
    )


def dictionary_encode(arrays: Sequence[pa.Array]) -> tuple[pa.Array, list[np.ndarray]]:
    """Dictionary-encode string arrays, returning the shared dictionary and each array's indices into it."""
    encoded = pa.chunked_array(arrays, pa.string()).dictionary_encode().chunks
    indices = np.concatenate(
        [np.empty(0, np.int32), *(chunk.indices.to_numpy() for chunk in encoded)]
    )
    dictionary = encoded[-1].dictionary if encoded else pa.array([], pa.string())
    pa.default_memory_pool().release_unused()
    return dictionary, np.split(
        indices, lengths_to_offsets([len(array) for array in arrays])[1:-1]
    )
