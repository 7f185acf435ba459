"""Flat array views of a text column's UTF-8 bytes and words, processed within each task in chunks of about 1 MB."""

from collections.abc import Callable, Iterable, Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from ordermill.llm.arrays import (
    lengths_to_bounds,
    mark_run_starts,
    concat_ranges,
    find_runs,
    splitmix64,
)

CHUNK_BYTES = 1 << 20


def byte_set(members: bytes) -> np.ndarray:
    """Return a 256-entry Boolean lookup table marking the bytes in ``members``."""
    return np.isin(np.arange(256), list(members))


NON_WHITESPACE_BYTES = ~byte_set(b" \t\n\x0b\x0c\r")


def to_binary_array(data: np.ndarray, bounds: np.ndarray) -> pa.Array:
    """Return a zero-copy Arrow binary array of ``data`` split at the byte offsets in ``bounds``."""
    buffers = [
        None,
        pa.py_buffer(np.ascontiguousarray(bounds, dtype=np.int64)),
        pa.py_buffer(data),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(bounds) - 1, buffers)


class Words(NamedTuple):
    """The words in a batch of texts, their byte offsets, and the index of each text's first word."""

    values: pa.Array
    starts: np.ndarray
    ends: np.ndarray
    bounds: np.ndarray

    def owners(self) -> np.ndarray:
        """Return the index of the text containing each word."""
        return np.repeat(np.arange(len(self.bounds) - 1), np.diff(self.bounds))

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each word that is deterministic across tasks."""
        if not len(self.values):
            return np.empty(0, dtype=np.uint64)
        encoded = self.values.dictionary_encode()
        data, bounds = Texts.of(encoded.dictionary)
        lengths = np.diff(bounds)
        byte_hashes = splitmix64(
            concat_ranges(np.zeros_like(lengths), lengths) << 8 | data
        )
        return splitmix64(np.add.reduceat(byte_hashes, bounds[:-1]))[
            encoded.indices.to_numpy()
        ]


class Texts(NamedTuple):
    """A batch of texts stored as concatenated bytes and boundary offsets."""

    data: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of(cls, column: pa.Array) -> "Texts":
        """Create a view of a string or binary column, treating nulls as empty texts."""
        column = column.cast(pa.large_binary()).fill_null(b"")
        _, offsets, data = column.buffers()
        bounds = np.frombuffer(offsets, dtype=np.int64)[
            column.offset : column.offset + len(column) + 1
        ]
        return cls(
            np.frombuffer(data or b"", dtype=np.uint8)[bounds[0] : bounds[-1]],
            bounds - bounds[0],
        )

    def translated(self, table: np.ndarray) -> np.ndarray:
        """Map each byte through a lookup table of 256 one-byte values."""
        return np.frombuffer(
            self.data.tobytes().translate(table.tobytes()), dtype=table.dtype
        )

    def lowered(self) -> "Texts":
        """Return the texts with ASCII letters lowercased."""
        return Texts(
            np.frombuffer(self.data.tobytes().lower(), dtype=np.uint8), self.bounds
        )

    def words(self, word_bytes: np.ndarray = NON_WHITESPACE_BYTES) -> Words:
        """Split each text into words, defined as maximal runs of ``word_bytes``."""
        in_word = self.translated(word_bytes)
        mid_word = np.zeros(len(in_word) + 1, dtype=bool)
        mid_word[1:-1] = in_word[1:] & in_word[:-1]
        mid_word[self.bounds] = False
        starts = np.flatnonzero(in_word & ~mid_word[:-1])
        ends = np.flatnonzero(in_word & ~mid_word[1:]) + 1
        values = to_binary_array(self.data[in_word], lengths_to_bounds(ends - starts))
        return Words(values, starts, ends, np.searchsorted(starts, self.bounds))

    def line_starts(self) -> np.ndarray:
        """Return the start offset of each text and line, plus the end offset of the last text."""
        return np.union1d(self.bounds, np.flatnonzero(self.data == ord("\n")) + 1)


def window_hashes(hashes: np.ndarray, width: int) -> np.ndarray:
    """Hash each sliding window of ``width`` consecutive word hashes."""
    count = max(len(hashes) - width + 1, 0)
    combined = hashes[:count].copy()
    for offset in range(1, width):
        combined *= np.uint64(0x9E3779B97F4A7C15)
        combined += hashes[offset : offset + count]
    return combined


def split_batches(
    batches: Iterable[pa.RecordBatch], chunk_bytes: int = CHUNK_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split batches into about ``chunk_bytes`` of ``text`` each to limit task memory. Longer texts are kept whole."""
    for batch in batches:
        offsets = lengths_to_bounds(
            pc.binary_length(batch["text"]).fill_null(0).to_numpy()
        )[:-1]
        for start, length in zip(*find_runs(mark_run_starts(offsets // chunk_bytes))):
            yield batch.slice(start, length)
        # Workers are reused across tasks, and Arrow's memory pool would otherwise retain this task's peak allocation.
        pa.default_memory_pool().release_unused()


def map_texts(
    docs: DataFrame, compute_columns: Callable[[Texts], Sequence], columns_ddl: str
) -> DataFrame:
    """Replace ``text`` with the columns defined by ``columns_ddl``, without a shuffle.

    ``compute_columns`` must return one value per text for each new column.
    """
    passthrough_schema = docs.drop("text").schema
    schema = StructType([*passthrough_schema, *StructType.fromDDL(columns_ddl)])
    added_schema = to_arrow_schema(StructType.fromDDL(columns_ddl))

    def process_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in split_batches(batches):
            values = map(
                pa.array, compute_columns(Texts.of(chunk["text"])), added_schema.types
            )
            yield pa.record_batch(
                [*chunk.select(passthrough_schema.names).columns, *values],
                names=schema.names,
            )

    return docs.mapInArrow(process_batches, schema)
