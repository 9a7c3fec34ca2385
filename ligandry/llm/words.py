"""Arrow UDF helpers for text columns and vectorized word tokenization."""

from collections.abc import Callable
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from ligandry.session import distribute_package

# Word separator bytes. All are ASCII, so multi-byte characters are never split.
WHITE_SPACE = bytes([0x20, *range(0x09, 0x0E)])
NOT_ALPHANUMERIC = bytes(code for code in range(128) if not chr(code).isalnum())

BATCH_BYTES = 4 << 20

_MAX_BATCH_BYTES_CONF = "spark.sql.execution.arrow.maxBytesPerBatch"
_CHUNK_BYTES = 1 << 20


def configure_workers(spark: SparkSession) -> None:
    """Distribute the package to the Python workers and limit the Arrow batch size.

    Spark's default batch of 10,000 documents would use several times its size in both JVM and
    Python memory, so batches are capped at ``BATCH_BYTES`` unless the session already sets a limit.
    """
    distribute_package(spark)
    if spark.conf.get(_MAX_BATCH_BYTES_CONF, None) is None:
        spark.conf.set(_MAX_BATCH_BYTES_CONF, BATCH_BYTES)


def apply_text_udf(
    function: Callable[[pa.StringArray], pa.Array],
    text: Column,
    result_type: str,
    chunk_bytes: int = _CHUNK_BYTES,
) -> Column:
    """Apply an Arrow function to whole texts in chunks of about ``chunk_bytes``, treating null as empty."""
    configure_workers(SparkSession.active())

    @F.arrow_udf(result_type)
    def apply_to_texts(texts: pa.Array) -> pa.Array:
        texts = texts.cast(pa.string())
        return apply_in_chunks(
            function, texts, get_bytes_and_offsets(texts)[1], chunk_bytes
        )

    # Mark the UDF nondeterministic so that Spark does not inline it into every filter on its result.
    return apply_to_texts.asNondeterministic()(F.coalesce(text, F.lit("")))


def apply_in_chunks(
    function: Callable, rows: pa.Array, offsets: np.ndarray, chunk_size: int
) -> pa.Array:
    """Apply a function to chunks of whole rows whose ``offsets`` span about ``chunk_size``."""
    bounds = [0, *np.flatnonzero(np.diff(offsets[:-1] // chunk_size)) + 1, len(rows)]
    results = pa.concat_arrays(
        [function(rows[start:end]) for start, end in pairwise(bounds)]
    )
    # Workers are reused across tasks and would otherwise retain their peak memory allocation.
    pa.default_memory_pool().release_unused()
    return results


def get_bytes_and_offsets(
    texts: pa.StringArray | pa.BinaryArray,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of all texts and their start offsets, ending with the total length."""
    _, offsets_buffer, data = texts.buffers()
    if not len(texts):
        return np.empty(0, np.uint8), np.zeros(1, np.int64)
    offsets = np.frombuffer(
        offsets_buffer, np.int32, len(texts) + 1, 4 * texts.offset
    ).astype(np.int64)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def from_bytes(
    data: np.ndarray, offsets: np.ndarray, data_type: pa.DataType = pa.string()
) -> pa.Array:
    """Build an Arrow array from bytes and offsets; the inverse of ``get_bytes_and_offsets``."""
    buffers = [None, pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(data)]
    return pa.Array.from_buffers(data_type, len(offsets) - 1, buffers)


def split_words(texts: pa.StringArray, separators: bytes = WHITE_SPACE) -> pa.ListArray:
    """Split each text on ``separators``, omitting empty tokens."""
    data, offsets = get_bytes_and_offsets(texts)
    word_byte_table = bytes(code not in separators for code in range(256))
    is_word_byte = np.frombuffer(data.tobytes().translate(word_byte_table), bool)
    is_word_start = is_word_byte.copy()
    is_word_start[1:] &= ~is_word_byte[:-1]
    text_starts = offsets[offsets < len(data)]
    is_word_start[text_starts] = is_word_byte[text_starts]
    word_bytes = data[is_word_byte]
    words = from_bytes(
        word_bytes,
        np.append(np.flatnonzero(is_word_start[is_word_byte]), len(word_bytes)),
    )
    list_offsets = np.searchsorted(np.flatnonzero(is_word_start), offsets).astype(
        np.int32
    )
    return pa.ListArray.from_arrays(list_offsets, words)


def get_parent_indices(lists: pa.ListArray) -> np.ndarray:
    """Return the index of the parent list for each flattened element."""
    return np.repeat(np.arange(len(lists)), np.diff(lists.offsets.to_numpy()))
