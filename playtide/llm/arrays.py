"""Vectorized helpers for processing batches of text as flat NumPy arrays on executors.

``bounds`` is an offsets array with one more entry than there are texts: text ``i`` spans the
elements from ``bounds[i]`` (inclusive) to ``bounds[i + 1]`` (exclusive).
"""

from collections.abc import Iterable, Iterator
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

# Bytes of text per chunk: large enough to amortize Python overhead, small enough for the CPU cache.
SLICE_BYTES = 1 << 19

# The odd constants of the SplitMix64 generator. The first is also the rolling hash base.
HASH_BASE = np.uint64(0x9E3779B97F4A7C15)
_MIX_FACTORS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)


class WordSpans(NamedTuple):
    """Start offsets and hashes of words delimited by ASCII whitespace, with per-text bounds."""

    starts: np.ndarray
    hashes: np.ndarray
    bounds: np.ndarray


def sizes_to_bounds(sizes) -> np.ndarray:
    """Return the bounds of consecutive segments with the given sizes."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def sizes_to_segment_ids(sizes) -> np.ndarray:
    """Return each element's segment index, given the sizes of consecutive segments."""
    return np.repeat(np.arange(len(sizes)), sizes)


def concat_ranges(starts, sizes) -> np.ndarray:
    """Concatenate the integer ranges that begin at ``starts[i]`` and have length ``sizes[i]``."""
    bounds = sizes_to_bounds(sizes)
    return np.repeat(starts - bounds[:-1], sizes) + np.arange(bounds[-1])


def sum_segments(values: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Return the sum of each segment of ``values``."""
    return np.diff(sizes_to_bounds(values)[bounds])


def is_run_start(values: np.ndarray) -> np.ndarray:
    """Return a mask marking the first element of each run of equal values."""
    mask = np.ones(len(values), dtype=bool)
    np.not_equal(values[1:], values[:-1], out=mask[1:])
    return mask


def chunk_by_size(sizes, limit: int) -> Iterator[slice]:
    """Yield consecutive slices, each totalling less than ``limit`` excluding its last item."""
    chunk_starts = np.flatnonzero(is_run_start(sizes_to_bounds(sizes)[:-1] // limit))
    return (
        slice(*endpoints)
        for endpoints in pairwise([*chunk_starts.tolist(), len(sizes)])
    )


def chunk_texts(texts: pa.Array, limit: int = SLICE_BYTES) -> Iterator[slice]:
    """Yield slices that each cover about ``limit`` bytes of text."""
    return chunk_by_size(pc.binary_length(texts).to_numpy(), limit)


def split_batches(
    batches: Iterable[pa.RecordBatch], limit: int = SLICE_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split record batches into batches of about ``limit`` bytes of ``text``."""
    for batch in batches:
        yield from (batch[chunk] for chunk in chunk_texts(batch["text"], limit))
        # Python workers are reused across tasks, and Arrow would otherwise retain its peak memory.
        pa.default_memory_pool().release_unused()


def get_utf8_buffers(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return a zero-copy view of the UTF-8 bytes of non-null texts, and their bounds."""
    offset_dtype = np.int64 if pa.types.is_large_string(texts.type) else np.int32
    _, offsets, data = texts.buffers()
    bounds = np.frombuffer(offsets, offset_dtype, texts.offset + len(texts) + 1)[
        texts.offset :
    ]
    data = np.frombuffer(data or b"", np.uint8)[bounds[0] : bounds[-1]]
    return data, bounds.astype(np.int64) - bounds[0]


def to_binary(values: np.ndarray, bounds: np.ndarray) -> pa.Array:
    """Pack each segment of ``values`` into one binary value, which Spark copies in bulk."""
    offsets = (bounds * values.itemsize).astype(np.int32)
    buffers = [None, pa.py_buffer(offsets), pa.py_buffer(values)]
    return pa.Array.from_buffers(pa.binary(), len(bounds) - 1, buffers)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijective mixing function on 64-bit values."""
    values = values.astype(np.uint64)
    for shift, factor in zip((30, 27), _MIX_FACTORS):
        values ^= values >> shift
        values *= factor
    values ^= values >> 31
    return values


def hash_spans(data: np.ndarray, starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Compute a 64-bit hash of each non-empty byte span, reading it in 8-byte blocks."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    uint64_view = np.ndarray(len(data), "<u8", padded, strides=(1,))

    def hash_blocks(offsets, remaining_bytes):
        excess_bits = (8 * np.maximum(8 - remaining_bytes, 0)).astype(np.uint64)
        return mix64(
            (uint64_view[offsets] << excess_bits)
            + remaining_bytes.astype(np.uint64) * HASH_BASE
        )

    hashes = hash_blocks(starts, sizes)
    long_span_ids = np.flatnonzero(sizes > 8)
    n_extra_blocks = (sizes[long_span_ids] - 1) // 8
    span_ids = np.repeat(long_span_ids, n_extra_blocks)
    block_offsets = 8 * concat_ranges(1, n_extra_blocks)
    np.add.at(
        hashes,
        span_ids,
        hash_blocks(starts[span_ids] + block_offsets, sizes[span_ids] - block_offsets),
    )
    return hashes


def digest_spans(
    values: np.ndarray, starts: np.ndarray, ends: np.ndarray, seed: int = 0
) -> pa.Array:
    """Compute a 128-bit digest of each span, making collisions negligible at corpus scale."""
    view = memoryview(values)
    spans = zip(starts.tolist(), ends.tolist())
    return pa.array(
        [xxhash.xxh3_128_digest(view[start:end], seed) for start, end in spans],
        pa.binary(),
    )


def hash_windows(values: np.ndarray, width: int) -> np.ndarray:
    """Compute a 32-bit rolling hash of each window of ``width`` values; high bits are best mixed."""
    hashes = values.astype(np.uint32)
    current_width = 1
    base = int(HASH_BASE >> 32)
    while current_width < width:
        step = min(current_width, width - current_width)
        hashes = hashes[:-step] * np.uint32(pow(base, step, 1 << 32)) + hashes[step:]
        current_width += step
    return hashes * np.uint32(base)


def is_word_byte(data: np.ndarray) -> np.ndarray:
    """Return a mask of the bytes that are not ASCII whitespace."""
    return (data != ord(" ")) & ((data < ord("\t")) | (data > ord("\r")))


def split_words(data: np.ndarray, bounds: np.ndarray) -> WordSpans:
    """Tokenize each text on ASCII whitespace and hash its words."""
    in_word = is_word_byte(data)
    is_continuation = np.zeros(len(data) + 1, dtype=bool)
    is_continuation[1:-1] = in_word[1:] & in_word[:-1]
    is_continuation[bounds] = False
    starts = np.flatnonzero(in_word & ~is_continuation[:-1])
    sizes = np.flatnonzero(in_word & ~is_continuation[1:]) + 1 - starts
    return WordSpans(
        starts, hash_spans(data, starts, sizes), np.searchsorted(starts, bounds)
    )
