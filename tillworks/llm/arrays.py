"""Vectorised helpers for processing a batch of strings as a single byte buffer.

Ragged arrays are stored as a flat array plus offsets (`bounds`): item i is `data[bounds[i]:bounds[i + 1]]`.
"""

import string
from collections.abc import Callable, Iterator
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa

SPACE = ord(" ")
# Odd multipliers: the golden ratio constant for the polynomial hash, and the SplitMix64 finaliser constants.
_HASH_BASE = 0x9E3779B97F4A7C15
_MIX_MULTIPLIERS = (0xBF58476D1CE4E5B9, 0x94D049BB133111EB)
# Small enough for a batch of hashes to stay in the CPU cache between steps.
_HASH_BATCH_SIZE = 2**14


def unpack_strings(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of `texts` and their offsets. Nulls are treated as empty strings."""
    binary = texts.cast(pa.large_binary()).fill_null(b"")
    _, offsets, data = binary.buffers()
    bounds = np.frombuffer(offsets, np.int64, len(binary) + 1, 8 * binary.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[bounds[0] : bounds[-1]],
        bounds - bounds[0],
    )


def pack_strings(data: np.ndarray, bounds: np.ndarray) -> pa.Array:
    """Build an Arrow binary array from bytes and offsets. This is the inverse of `unpack_strings`."""
    buffers = [
        None,
        pa.py_buffer(np.ascontiguousarray(bounds, np.int64)),
        pa.py_buffer(data),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(bounds) - 1, buffers)


def lengths_to_bounds(lengths: np.ndarray) -> np.ndarray:
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges defined by `starts` and `lengths`."""
    bounds = lengths_to_bounds(lengths)
    return np.repeat(starts - bounds[:-1], lengths) + np.arange(bounds[-1])


def segment_sums(values: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Return the sum of each segment, or zero for empty segments."""
    non_empty = np.diff(bounds) > 0
    totals = np.zeros((len(non_empty), *values.shape[1:]), values.dtype)
    totals[non_empty] = np.add.reduceat(values, bounds[:-1][non_empty])
    return totals


def batch_slices(bounds: np.ndarray, target_size: int) -> Iterator[slice]:
    """Yield slices that batch whole items. A batch exceeds `target_size` by at most the size of its last item."""
    split_indices = np.flatnonzero(np.diff(bounds[:-1] // target_size)) + 1
    return (
        slice(start, end)
        for start, end in pairwise([0, *split_indices.tolist(), len(bounds) - 1])
    )


def list_bounds(lists: pa.ListArray) -> np.ndarray:
    return lengths_to_bounds(lists.value_lengths().fill_null(0).to_numpy())


def apply_in_blocks(
    function: Callable[[pa.Array], pa.Array], items: pa.Array, target_size: int
) -> pa.Array:
    """Apply `function` in blocks of about `target_size` bytes or elements, without splitting any string or list."""
    bounds = (
        list_bounds(items) if pa.types.is_list(items.type) else unpack_strings(items)[1]
    )
    return pa.concat_arrays(
        [function(items[block]) for block in batch_slices(bounds, target_size)]
    )


def range_hasher(values: np.ndarray) -> Callable[[np.ndarray, np.ndarray], np.ndarray]:
    """Return a function that computes a 64-bit hash of each range `values[start:end]` in constant time."""
    prefix_hashes = np.cumprod(np.full(len(values) + 1, _HASH_BASE, np.uint64))
    prefix_hashes[1:] *= values
    np.cumsum(prefix_hashes, out=prefix_hashes)
    inverse_powers = np.cumprod(
        np.full(len(values) + 1, pow(_HASH_BASE, -1, 2**64), np.uint64)
    )

    def hash_ranges(starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        return _mix_hashes(
            (prefix_hashes[ends] - prefix_hashes[starts]) * inverse_powers[starts]
        )

    return hash_ranges


def _mix_hashes(hashes: np.ndarray) -> np.ndarray:
    for multiplier in _MIX_MULTIPLIERS:
        hashes ^= hashes >> 31
        hashes *= np.uint64(multiplier)
    return hashes ^ hashes >> 31


def window_hashes(values: np.ndarray, width: int) -> np.ndarray:
    """Hash each sliding window of `width` values, zero-padding at the end. The high bits are the best mixed."""
    hashes = np.zeros(len(values) + width - 1, np.uint64)
    np.multiply(values, np.uint64(_MIX_MULTIPLIERS[0]), out=hashes[: len(values)])
    for start in range(0, len(values), _HASH_BATCH_SIZE):
        value_hashes = rolling = hashes[start : start + _HASH_BATCH_SIZE + width - 1]
        span = 1
        for bit in f"{width:b}"[1:]:
            rolling = (
                rolling[:-span] * np.uint64(pow(_HASH_BASE, span, 2**64))
                + rolling[span:]
            )
            span = 2 * span
            if bit == "1":
                rolling = rolling[:-1] * np.uint64(_HASH_BASE) + value_hashes[span:]
                span = span + 1
        hashes[start : start + len(rolling)] = rolling
    return hashes[: len(values)]


class Words(NamedTuple):
    """A batch of texts tokenised into ASCII-lowercased words. Each word in `data` ends with exactly one space."""

    data: np.ndarray
    bounds: np.ndarray
    text_bounds: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array, separators: str = string.whitespace) -> "Words":
        translation_table = bytes.maketrans(
            (string.ascii_uppercase + separators).encode(),
            (string.ascii_lowercase + " " * len(separators)).encode(),
        )
        raw, raw_bounds = unpack_strings(texts)
        data = np.frombuffer(
            np.insert(raw, raw_bounds, SPACE).tobytes().translate(translation_table),
            np.uint8,
        )
        in_word = data != SPACE
        boundaries = np.flatnonzero(in_word[1:] != in_word[:-1])
        starts, ends = boundaries[::2], boundaries[1::2]
        text_bounds = np.searchsorted(starts, raw_bounds + np.arange(len(raw_bounds)))
        return cls(
            data[1:][in_word[1:] | in_word[:-1]],
            lengths_to_bounds(ends - starts + 1),
            text_bounds,
        )

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each word, computed in 8-byte chunks."""

        def hash_chunks(starts: np.ndarray, remaining_bytes: np.ndarray) -> np.ndarray:
            word_bits = chunks[starts] << (
                64 - 8 * np.minimum(remaining_bytes, 8)
            ).view(np.uint64)
            return _mix_hashes(
                word_bits + remaining_bytes.view(np.uint64) * np.uint64(_HASH_BASE)
            )

        chunks = np.ndarray(
            len(self.data),
            "<u8",
            np.append(self.data, np.zeros(8, np.uint8)),
            strides=1,
        )
        starts = self.bounds[:-1]
        lengths = np.diff(self.bounds) - 1
        hashes = hash_chunks(starts, lengths)
        long_words = np.flatnonzero(lengths > 8)
        extra_chunks = (lengths[long_words] - 1) // 8
        word_idx = np.repeat(long_words, extra_chunks)
        offsets = 8 * concat_ranges(np.ones_like(extra_chunks), extra_chunks)
        hashes[long_words] += segment_sums(
            hash_chunks(starts[word_idx] + offsets, lengths[word_idx] - offsets),
            lengths_to_bounds(extra_chunks),
        )
        return hashes


def word_spans(text: str) -> tuple[np.ndarray, np.ndarray]:
    """Return the start and end offsets, in code points, of each word in `text` as tokenised by `Words`."""
    code_points = np.frombuffer(f" {text} ".encode("utf-32-le"), "<u4")
    in_word = (code_points != SPACE) & (
        (code_points < ord("\t")) | (code_points > ord("\r"))
    )
    boundaries = np.flatnonzero(in_word[1:] != in_word[:-1])
    return boundaries[::2], boundaries[1::2]
