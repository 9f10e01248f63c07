"""Executor-side text processing: vectorised tokenisation and hashing over size-bounded slices of UTF-8 bytes."""

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from tillroll.llm.arrays import (
    lengths_to_offsets,
    concat_ranges,
    splitmix64,
    iter_row_slices,
)

SLICE_BYTES = 1 << 20

_FIRST_BYTES = np.array([(1 << 8 * num_bytes) - 1 for num_bytes in range(9)], np.uint64)


@dataclass(frozen=True)
class Texts:
    """Texts stored in a contiguous byte buffer, where text ``i`` is ``data[offsets[i]:offsets[i + 1]]``."""

    data: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, strings: pa.Array) -> "Texts":
        """Build from an Arrow array, treating nulls as empty strings."""
        binary_array = strings.cast(pa.large_binary()).fill_null(b"")
        if len(binary_array) == 0:
            return cls(np.empty(0, np.uint8), np.zeros(1, np.int64))
        _, offset_buffer, data_buffer = binary_array.buffers()
        offsets = np.frombuffer(
            offset_buffer, np.int64, len(binary_array) + 1, 8 * binary_array.offset
        )
        return cls(
            np.frombuffer(data_buffer or b"", np.uint8)[offsets[0] : offsets[-1]],
            offsets - offsets[0],
        )

    def __len__(self) -> int:
        return len(self.offsets) - 1

    def to_arrow(self) -> pa.Array:
        """Return the texts as an Arrow binary array."""
        buffers = [None, pa.py_buffer(self.offsets), pa.py_buffer(self.data)]
        return pa.Array.from_buffers(pa.large_binary(), len(self), buffers)

    def in_slices(self) -> Iterator[tuple[slice, "Texts"]]:
        """Yield whole texts in slices of about 1 MB, keeping working memory independent of Spark's batch size."""
        for row_slice in iter_row_slices(self.offsets, SLICE_BYTES):
            offsets = self.offsets[row_slice.start : row_slice.stop + 1]
            yield row_slice, Texts(
                self.data[offsets[0] : offsets[-1]], offsets - offsets[0]
            )


@dataclass(frozen=True)
class Spans:
    """Byte ranges, such as words or lines, with the number of ranges per text."""

    starts: np.ndarray
    lengths: np.ndarray
    counts: np.ndarray


def make_text_udf(
    batch_func: Callable[[Texts], pa.Array], return_type: str
) -> Callable[[Column | str], Column]:
    """Create an Arrow UDF over a text column from a function that returns one value per text in a slice.

    ``batch_func`` receives nulls as empty strings, and invalid UTF-8 bytes are replaced with U+FFFD.
    """

    @F.arrow_udf(return_type)
    def apply_to_slices(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            for _, texts in Texts.of(batch).in_slices():
                yield batch_func(texts)

    return lambda text: apply_to_slices(
        F.make_valid_utf8(
            (F.col(text) if isinstance(text, str) else text).cast("string")
        )
    )


def is_whitespace(data: np.ndarray) -> np.ndarray:
    """Return a mask of ASCII whitespace bytes: space, tab and the line terminators U+000A to U+000D."""
    return (data == 0x20) | ((data >= 0x09) & (data <= 0x0D))


def lower_ascii(data: np.ndarray) -> np.ndarray:
    """Lowercase ASCII letters, leaving other bytes unchanged."""
    return data + ((data >= ord("A")) & (data <= ord("Z"))) * np.uint8(32)


def find_spans(texts: Texts, mask: np.ndarray) -> Spans:
    """Find maximal runs of bytes where ``mask`` is true, without crossing text boundaries."""
    continues_span = np.zeros(len(mask) + 1, bool)
    continues_span[1:-1] = mask[1:] & mask[:-1]
    continues_span[texts.offsets] = False
    starts = np.flatnonzero(mask & ~continues_span[:-1])
    inclusive_ends = np.flatnonzero(mask & ~continues_span[1:])
    return Spans(
        starts,
        inclusive_ends - starts + 1,
        np.diff(np.searchsorted(starts, texts.offsets)),
    )


def find_words(texts: Texts) -> Spans:
    """Find the spans of whitespace-separated words."""
    return find_spans(texts, ~is_whitespace(texts.data))


def hash_spans(data: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Compute a 64-bit hash of each span's full contents, reading 8-byte chunks."""
    uint64_view = np.ndarray(
        len(data) + 1,
        "<u8",
        np.concatenate([data, np.zeros(8, np.uint8)]),
        strides=(1,),
    )
    hashes = splitmix64(
        uint64_view[starts] & _FIRST_BYTES[np.minimum(lengths, 8)]
    ) + lengths.astype(np.uint64)
    long_spans = np.flatnonzero(lengths > 8)
    extra_chunk_counts = (lengths[long_spans] - 1) // 8
    span_idx = np.repeat(long_spans, extra_chunk_counts)
    chunk_offsets = 8 * concat_ranges(1, extra_chunk_counts)
    chunks = (
        uint64_view[starts[span_idx] + chunk_offsets]
        & _FIRST_BYTES[np.minimum(lengths[span_idx] - chunk_offsets, 8)]
    )
    np.add.at(
        hashes,
        span_idx,
        splitmix64(splitmix64(chunks) + chunk_offsets.astype(np.uint64)),
    )
    return hashes


def hash_ngrams(
    words: np.ndarray, counts: np.ndarray, n: int
) -> tuple[np.ndarray, np.ndarray]:
    """Combine word hashes into n-gram hashes, and return them with the n-gram count per text.

    A text with at least one but fewer than ``n`` words produces a single n-gram.
    """
    starts = lengths_to_offsets(counts + n - 1)
    padded_hashes = np.zeros(starts[-1] + n, np.uint64)
    padded_hashes[concat_ranges(starts[:-1], counts)] = words
    ngram_hashes = np.zeros(starts[-1], np.uint64)
    for offset in range(n):
        ngram_hashes *= np.uint64(0xD1342543DE82EF95)
        ngram_hashes += padded_hashes[offset : offset + len(ngram_hashes)]
    ngram_counts = np.maximum(counts - n + 1, np.minimum(counts, 1))
    return (
        splitmix64(ngram_hashes[concat_ranges(starts[:-1], ngram_counts)]),
        ngram_counts,
    )


def count_distinct_hashes(
    hashes: np.ndarray, counts: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return each text's distinct hashes in ascending order, their frequencies, and the distinct count per text."""
    offsets = lengths_to_offsets(counts)
    sorted_hashes = hashes.copy()
    for start, stop in zip(offsets[:-1].tolist(), offsets[1:].tolist(), strict=True):
        sorted_hashes[start:stop].sort()
    is_run_start = np.ones(len(sorted_hashes) + 1, bool)
    is_run_start[1:-1] = sorted_hashes[1:] != sorted_hashes[:-1]
    is_run_start[offsets] = True
    run_starts = np.flatnonzero(is_run_start)
    return (
        sorted_hashes[run_starts[:-1]],
        np.diff(run_starts),
        np.diff(np.searchsorted(run_starts, offsets)),
    )
