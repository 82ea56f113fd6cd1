"""Word splitting and hashing for batches of texts, using flat arrays."""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from gradewell.llm import batches

# Whitespace is the space and the control characters from tab to carriage return.
WHITESPACE_CHARS = r"\x20\x09-\x0D"

# SplitMix64 constants. The base is odd, so it is invertible modulo 2^64.
_HASH_BASE = 0x9E3779B97F4A7C15
_MIX_MULTIPLIERS = (0xBF58476D1CE4E5B9, 0x94D049BB133111EB)


@dataclass(frozen=True)
class Words:
    """The words of a batch of texts, stored in `data` with one space after each word.

    Word `i` starts at byte `starts[i]`, and text `t` contains the words in `[bounds[t], bounds[t + 1])`.
    `sources[i]` is the word's byte offset in the input texts, counting one separator byte after each text.
    """

    data: np.ndarray
    starts: np.ndarray
    bounds: np.ndarray
    sources: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        """The number of words in each text."""
        return np.diff(self.bounds)

    def windows(self, width: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the first word index and the text index of every sliding window of `width` words within a text."""
        window_counts = np.maximum(self.counts - width + 1, 0)
        return batches.concat_ranges(
            self.bounds[:-1], window_counts
        ), batches.offsets_to_segment_ids(batches.lengths_to_offsets(window_counts))

    def joined(self, start: np.ndarray, end: np.ndarray) -> Iterator[bytes]:
        """Return the words in each `[start, end)` range, joined by single spaces."""
        spans = map(slice, self.starts[start].tolist(), (self.starts[end] - 1).tolist())
        return map(self.data.tobytes().__getitem__, spans)

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of every word, computed in eight-byte blocks."""
        padded = np.concatenate([self.data, np.zeros(8, np.uint8)])
        uint64_view = np.ndarray(len(self.data) + 1, "<u8", padded, strides=(1,))
        lengths = np.diff(self.starts)
        block_counts = (lengths + 7) // 8
        block_offsets = (
            batches.concat_ranges(np.zeros_like(block_counts), block_counts) * 8
        )
        excess_bits = (
            np.maximum(block_offsets + 8 - np.repeat(lengths, block_counts), 0).astype(
                np.uint64
            )
            * 8
        )
        blocks = (
            uint64_view[np.repeat(self.starts[:-1], block_counts) + block_offsets]
            << excess_bits
            >> excess_bits
        )
        mixed = mix64(blocks + block_offsets.astype(np.uint64) * np.uint64(_HASH_BASE))
        return np.add.reduceat(mixed, batches.lengths_to_offsets(block_counts)[:-1])


def split_on_whitespace(texts: pa.Array) -> Words:
    """Split texts into whitespace-delimited words, without normalisation."""
    data, offsets = to_space_terminated_utf8(texts)
    return _split(data, offsets, (data != 0x20) & ((data < 0x09) | (data > 0x0D)))


def split_normalised(texts: pa.Array) -> Words:
    """Split texts into lowercase alphanumeric words, discarding punctuation and whitespace."""
    data, offsets = to_space_terminated_utf8(
        pc.replace_substring_regex(pc.utf8_lower(texts), r"[^\x00-\x7F\pL\pM\pN]", " ")
    )
    return _split(
        data,
        offsets,
        (data > 0x7F)
        | ((data >= 0x61) & (data <= 0x7A))
        | ((data >= 0x30) & (data <= 0x39)),
    )


def to_space_terminated_utf8(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Like `batches.to_utf8_buffers`, but append a space to every text so that no word spans two texts."""
    data, offsets = batches.to_utf8_buffers(texts)
    return np.insert(data, offsets[1:], 0x20), offsets + np.arange(len(offsets))


def _split(data: np.ndarray, offsets: np.ndarray, word_mask: np.ndarray) -> Words:
    boundaries = np.flatnonzero(np.diff(word_mask, prepend=False))
    starts, ends = boundaries[::2], boundaries[1::2]
    data[ends], word_mask[ends] = 0x20, True
    return Words(
        data[word_mask],
        batches.lengths_to_offsets(ends - starts + 1),
        np.searchsorted(starts, offsets),
        starts,
    )


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijection on unsigned 64-bit integers."""
    values = (values ^ (values >> 30)) * np.uint64(_MIX_MULTIPLIERS[0])
    values = (values ^ (values >> 27)) * np.uint64(_MIX_MULTIPLIERS[1])
    return values ^ (values >> 31)


def rolling_hashes(hashes: np.ndarray, width: int) -> np.ndarray:
    """Return the Karp-Rabin hash, modulo 2^64, of every window of `width` consecutive `hashes`."""
    n_windows = max(len(hashes) - width + 1, 0)
    prefix_sums = np.zeros(len(hashes) + 1, np.uint64)
    np.cumsum(hashes * _powers(_HASH_BASE, len(hashes)), out=prefix_sums[1:])
    return (prefix_sums[width:] - prefix_sums[:n_windows]) * _powers(
        pow(_HASH_BASE, -1, 2**64), n_windows
    )


def _powers(base: int, count: int) -> np.ndarray:
    return np.cumprod(np.full(count, base, np.uint64))


def coverage_mask(size: int, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Return a mask of length `size` marking the positions covered by at least one `[start, end)` interval."""
    return (
        np.cumsum(
            np.bincount(starts, minlength=size + 1)
            - np.bincount(ends, minlength=size + 1)
        )[:size]
        > 0
    )
