"""Helpers for processing partitions with NumPy in size-bounded Arrow blocks."""

from collections.abc import Callable, Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

BLOCK_BYTES = 4 * 2**20

ARROW_BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"


def map_blocks(
    df: DataFrame,
    func: Callable[..., Sequence],
    schema: str,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Apply `func` to the columns of each block. It must return columns matching `schema`.

    A block holds at most `block_bytes`, or one oversized row, regardless of Spark's batch size.
    """
    limit_arrow_batches(df.sparkSession)
    spark_schema = StructType.fromDDL(schema)
    large_types = df.sparkSession.conf.get("spark.sql.execution.arrow.useLargeVarTypes")
    arrow_schema = to_arrow_schema(
        spark_schema, prefers_large_types=large_types == "true"
    )

    def process_partition(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for block in _rebatch(batches, block_bytes):
            yield pa.record_batch(list(func(*block.columns)), schema=arrow_schema)
            # Workers are reused and would otherwise retain their peak memory in later stages.
            pa.default_memory_pool().release_unused()
            pa.system_memory_pool().release_unused()

    return df.mapInArrow(process_partition, spark_schema)


def limit_arrow_batches(spark: SparkSession) -> None:
    """Cap Arrow batches at about one block, unless the session already configures a size.

    Without the cap, a text batch takes tens of megabytes and is held twice off-heap in the JVM and
    once in the Python worker. Evaluation is lazy, so the setting must outlive the operator call.
    """
    if spark.conf.get(ARROW_BATCH_SETTING, None) is None:
        spark.conf.set(ARROW_BATCH_SETTING, BLOCK_BYTES)


def flatten_to_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of all texts and their offsets, treating null as empty."""
    texts = texts.cast(pa.large_binary()).fill_null(b"")
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64)[
        texts.offset : texts.offset + len(texts) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def split_bytes(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """View the bytes between consecutive offsets as an array of binary values."""
    buffers = [
        None,
        pa.py_buffer(offsets.astype(np.int64, copy=False)),
        pa.py_buffer(data),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def to_byte_strings(texts: pa.Array) -> list[bytes]:
    """Return each text as UTF-8 bytes, treating null as empty."""
    return (
        texts.cast(pa.large_binary())
        .fill_null(b"")
        .to_numpy(zero_copy_only=False)
        .tolist()
    )


def is_ascii_space(data: np.ndarray) -> np.ndarray:
    """Return a mask of ASCII whitespace bytes: space, and tab through carriage return."""
    return (data == 0x20) | (data - np.uint8(0x09) <= 0x0D - 0x09)


def lengths_to_offsets(lengths: Sequence[int] | np.ndarray) -> np.ndarray:
    """Convert segment lengths to start offsets, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def gather(
    values: np.ndarray, offsets: np.ndarray, indices: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Concatenate the segments of `values` at `indices`, and return them with their new offsets."""
    segments = pa.LargeListArray.from_arrays(offsets, values).take(indices)
    return segments.values.to_numpy(), segments.offsets.to_numpy()


def _rebatch(
    batches: Iterable[pa.RecordBatch], max_bytes: int
) -> Iterator[pa.RecordBatch]:
    buffer, buffered_bytes = [], 0
    for batch in batches:
        for chunk in _split_batch(batch, max_bytes // 8):
            if buffer and buffered_bytes + chunk.nbytes > max_bytes:
                yield pa.concat_batches(buffer)
                buffer, buffered_bytes = [], 0
            buffer.append(chunk)
            buffered_bytes += chunk.nbytes
    if buffer:
        yield pa.concat_batches(buffer)


def _split_batch(batch: pa.RecordBatch, max_bytes: int) -> Iterator[pa.RecordBatch]:
    if batch.num_rows > 1 and batch.nbytes > max_bytes:
        yield from _split_batch(batch.slice(0, batch.num_rows // 2), max_bytes)
        yield from _split_batch(batch.slice(batch.num_rows // 2), max_bytes)
    elif batch.num_rows:
        yield batch
