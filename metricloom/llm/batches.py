"""NumPy and Arrow helpers for batch processing within Spark tasks."""

from collections.abc import Callable, Iterator, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from metricloom.llm.expressions import text_or_empty

# Texts are processed in chunks of about this many bytes to bound per-task memory usage.
CHUNK_BYTES = 2 << 20
_ROW_BYTES = 12
_BATCH_BYTES_CONFIG_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"

# Maps a chunk of texts to output columns, each with one value per text.
TextKernel = Callable[[pa.Array], Sequence[pa.Array | np.ndarray]]


def configure_arrow_batch_size(spark: SparkSession) -> None:
    """Limit Arrow batches to `CHUNK_BYTES`, unless the session already configures a limit.

    By default a batch is up to 64 MB, and both the JVM and Python buffer several times that. The
    setting is read at execution time, so it is left on the session. It does not affect results.
    """
    if spark.conf.get(_BATCH_BYTES_CONFIG_KEY, None) is None:
        spark.conf.set(_BATCH_BYTES_CONFIG_KEY, CHUNK_BYTES)


def select_text_input(docs: DataFrame, *cols: Column | str) -> DataFrame:
    """Select `doc_id`, `cols` and `text` as the input to a Python task.

    Null texts become empty strings, and invalid UTF-8 bytes are replaced with U+FFFD.
    """
    configure_arrow_batch_size(docs.sparkSession)
    text = F.make_valid_utf8(text_or_empty("text"))
    return docs.select(F.col("doc_id").cast("long"), *cols, text.alias("text"))


def map_texts(
    docs: DataFrame, schema: str, kernel: TextKernel, *cols: Column | str
) -> DataFrame:
    """Apply `kernel` to the texts, returning `doc_id`, `cols` and the `schema` columns per row."""
    input_df = select_text_input(docs, *cols)
    output_schema = StructType([*input_df.schema[:-1], *StructType.fromDDL(schema)])
    names = output_schema.names

    def apply_kernel(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in iter_text_chunks(batches):
            yield pa.record_batch(
                [*chunk.columns[:-1], *kernel(chunk["text"])], names=names
            )

    return input_df.mapInArrow(apply_kernel, output_schema)


def iter_text_chunks(
    batches: Iterator[pa.RecordBatch], chunk_bytes: int = CHUNK_BYTES
) -> Iterator[pa.RecordBatch]:
    """Rebatch rows into chunks of about `chunk_bytes` of text, without splitting any text."""
    buffer, buffered_bytes = [], 0
    for batch in batches:
        sizes = pc.binary_length(batch["text"]).to_numpy() + _ROW_BYTES
        for rows in slice_by_size(sizes, chunk_bytes):
            buffer.append(batch[rows])
            buffered_bytes += sizes[rows].sum()
            if buffered_bytes > 0.75 * chunk_bytes:
                yield pa.concat_batches(buffer)
                buffer, buffered_bytes = [], 0
    if buffer:
        yield pa.concat_batches(buffer)


def iter_complete_groups(
    batches: Iterator[pa.RecordBatch], key: str
) -> Iterator[pa.Table]:
    """Yield tables that never split a group. Input must be sorted by the numeric `key` column."""
    buffer = []
    for batch in filter(len, batches):
        keys = batch[key].to_numpy()
        if last_group_start := int(np.searchsorted(keys, keys[-1])):
            yield pa.Table.from_batches([*buffer, batch[:last_group_start]])
            buffer = []
        buffer.append(batch[last_group_start:])
    if buffer:
        yield pa.Table.from_batches(buffer)


def slice_by_size(sizes: np.ndarray, target_size: int) -> list[slice]:
    """Return consecutive slices that each total less than `target_size` before their last item."""
    return run_slices(sizes_to_offsets(sizes)[:-1] // target_size)


def run_slices(values: np.ndarray) -> list[slice]:
    """Return a slice for each run of equal values."""
    return [
        slice(*bounds)
        for bounds in pairwise([*run_starts(values).tolist(), len(values)])
    ]


def run_starts(values: np.ndarray) -> np.ndarray:
    """Return the start index of each run of equal values."""
    is_run_start = np.ones(len(values), bool)
    is_run_start[1:] = values[1:] != values[:-1]
    return np.flatnonzero(is_run_start)


def sizes_to_offsets(sizes: np.ndarray | Sequence[int]) -> np.ndarray:
    """Return each item's start offset in a flat array, followed by the total size."""
    offsets = np.zeros(len(sizes) + 1, np.int64)
    np.cumsum(sizes, dtype=np.int64, out=offsets[1:])
    return offsets


def offsets_to_parent_indices(offsets: np.ndarray) -> np.ndarray:
    """Return the parent item's index for each element of a flattened array."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def concatenate_ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Concatenate `range(start, start + size)` for each start and size."""
    offsets = sizes_to_offsets(sizes)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], sizes)


def unpack_strings(strings: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the flat byte buffer and offsets of a string array, which must have no nulls."""
    strings = strings.cast(pa.large_binary())
    _, offsets, data = strings.buffers()
    offsets = np.frombuffer(offsets, np.int64)[strings.offset :][: len(strings) + 1]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build a binary array from a byte buffer and offsets; the inverse of `unpack_strings`."""
    buffers = [None, pa.py_buffer(offsets), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def substrings(data: np.ndarray, starts: np.ndarray, sizes: np.ndarray) -> pa.Array:
    """Extract short, possibly overlapping byte ranges of `data` into a binary array."""
    width = int(sizes.max(initial=1))
    windows = sliding_window_view(np.pad(data, (0, width)), width)
    prefix_masks = np.tri(width + 1, width, -1, dtype=bool)
    offsets = sizes_to_offsets(sizes)
    output = np.empty(offsets[-1], np.uint8)
    for rows in slice_by_size(sizes, CHUNK_BYTES):
        substring_bytes = windows[starts[rows]][prefix_masks[sizes[rows]]]
        output[offsets[rows.start] : offsets[rows.stop]] = substring_bytes
    return binary_array(output, offsets)


def unpack_lists(lists: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the flattened values and offsets of numeric lists, treating null lists as empty."""
    return lists.flatten().to_numpy(zero_copy_only=False), list_offsets(lists)


def flatten_lists(lists: pa.ChunkedArray) -> np.ndarray:
    """Flatten a column of numeric lists into a NumPy array."""
    return pc.list_flatten(lists).to_numpy()


def list_offsets(lists: pa.Array) -> np.ndarray:
    return sizes_to_offsets(pc.list_value_length(lists).fill_null(0).to_numpy())


def list_array(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.Array:
    """Build a list array from flat values and offsets; the inverse of `unpack_lists`."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def concatenate_lists(lists: pa.Array, offsets: np.ndarray) -> pa.Array:
    """Concatenate the lists between each pair of consecutive offsets."""
    return list_array(lists.flatten(), list_offsets(lists)[offsets])


def splitmix64(keys: np.ndarray) -> np.ndarray:
    """Hash unsigned 64-bit keys with the bijective SplitMix64 finaliser."""
    keys = (keys ^ (keys >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    keys = (keys ^ (keys >> 27)) * np.uint64(0x94D049BB133111EB)
    return keys ^ (keys >> 31)
