"""Array helpers for code that runs on executors."""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa

_GOLDEN_RATIO = 0x9E3779B97F4A7C15


def mix(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finaliser, a bijective bit mixer for unsigned 64-bit integers."""
    values = (values ^ (values >> 30)) * 0xBF58476D1CE4E5B9
    values = (values ^ (values >> 27)) * 0x94D049BB133111EB
    return values ^ (values >> 31)


def combine_hashes(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    """Combine two hash arrays element-wise. The result depends on argument order."""
    return mix(first * _GOLDEN_RATIO + (second ^ (second >> 32)) + 1)


def ahead(values: np.ndarray, offset: int) -> np.ndarray:
    """Shift values left by ``offset`` positions, padding the end with zeros."""
    return np.pad(values[offset:], (0, min(offset, len(values))))


def rolling_hashes(hashes: np.ndarray, width: int) -> np.ndarray:
    """Hash the window of ``width`` hashes starting at each position, in log(width) passes."""
    current_width = 1
    while current_width < width:
        step = min(current_width, width - current_width)
        hashes = combine_hashes(hashes, ahead(hashes, step))
        current_width += step
    return hashes


def chunk_texts(
    texts: pa.Array | pa.ChunkedArray, max_bytes: int = 1 << 18, max_texts: int = 128
) -> Iterator[list[bytes]]:
    """Yield consecutive chunks of whole texts, sized so their working arrays fit in CPU cache."""
    chunk: list[bytes] = []
    chunk_bytes = 0
    for text in texts:
        chunk.append(text.as_py())
        chunk_bytes += len(chunk[-1])
        if chunk_bytes >= max_bytes or len(chunk) == max_texts:
            yield chunk
            chunk, chunk_bytes = [], 0
    if chunk:
        yield chunk


class WordSpans:
    """Byte offsets of the words in a batch of UTF-8 texts, split on ASCII whitespace.

    Word ``i`` is ``data[starts[i]:ends[i]]``, and text ``t`` has ``counts[t]`` words.
    """

    def __init__(self, texts: Sequence[bytes]) -> None:
        self.data = np.frombuffer(b" ".join([b"", *texts, b" " * 8]), np.uint8)
        is_whitespace = (self.data == 0x20) | (self.data - 0x09 < 5)
        word_boundaries = np.flatnonzero(is_whitespace[1:] != is_whitespace[:-1]) + 1
        self.starts = word_boundaries[::2]
        self.ends = word_boundaries[1::2]
        text_offsets = np.cumsum([0, *(len(text) + 1 for text in texts)])
        self.counts = np.diff(np.searchsorted(self.starts, text_offsets))

    def hashes(self) -> np.ndarray:
        """Compute a 64-bit hash of each word, reading it in eight-byte blocks."""
        lengths = self.ends - self.starts
        block_counts = (lengths + 7) >> 3
        offsets = 8 * places(block_counts)
        unaligned_view = np.ndarray(len(self.data) - 7, "<u8", self.data, strides=1)
        remaining_bytes = np.repeat(lengths, block_counts) - offsets
        excess_bits = (8 * np.maximum(8 - remaining_bytes, 0)).view(np.uint64)
        blocks = (
            unaligned_view[np.repeat(self.starts, block_counts) + offsets]
            << excess_bits
        )
        return np.add.reduceat(
            mix(mix(blocks) + remaining_bytes.view(np.uint64)),
            np.cumsum(block_counts) - block_counts,
        )


def places(counts: np.ndarray) -> np.ndarray:
    """Return each element's index within its segment, given the lengths of consecutive segments."""
    return np.arange(counts.sum()) - np.repeat(np.cumsum(counts) - counts, counts)


def union_components(
    roots: np.ndarray, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Apply union-find to a batch of edges and return each node's root, its component's minimum."""
    while (roots_differ := roots[left] != roots[right]).any():
        left = roots[left[roots_differ]]
        right = roots[right[roots_differ]]
        roots = roots.copy()
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(grandparents := roots[roots], roots):
            roots = grandparents
    return roots
