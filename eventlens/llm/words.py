"""Words and word shingles of many texts at once, as 64-bit hashes.

A word is a run of characters other than the space and the control characters
tab to carriage return. Texts are read as UTF-8 bytes straight from Arrow
buffers, so no Python string is made. All functions see whole texts; long
batches are cut between texts only to bound memory.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

_BLOCK = 1 << 19  # bytes hashed at a time, so that the scratch arrays stay in the CPU cache
_BASE = 0x9E3779B97F4A7C15
_MASK = (1 << 64) - 1

_space = np.zeros(256, bool)
_space[[0x20, 0x09, 0x0A, 0x0B, 0x0C, 0x0D]] = True
_code = np.random.default_rng(20240501).integers(1, 1 << 63, 256, dtype=np.uint64)
_code[ord("A") : ord("Z") + 1] = _code[ord("a") : ord("z") + 1]  # A-Z count as a-z


def _powers(base: int, n: int) -> np.ndarray:
    out = np.full(n, base, np.uint64)
    out[0] = 1
    return np.multiply.accumulate(out)


_up, _down = _powers(_BASE, _BLOCK), _powers(pow(_BASE, -1, 1 << 64), _BLOCK)


def mix(x: np.ndarray) -> np.ndarray:
    """Scrambles 64-bit values one to one, so that every bit depends on every other."""
    x = (x ^ (x >> np.uint64(31))) * np.uint64(0x7FB5D329728EA185)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x81DADEF4BC2DD44D)
    return x ^ (x >> np.uint64(33))


def utf8(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Bytes of all texts and the n + 1 offsets between them; a null text is empty."""
    texts = texts.cast(pa.large_binary()).fill_null(b"")
    _, offsets, data = texts.buffers()
    if len(texts) == 0 or data is None:
        return np.zeros(0, np.uint8), np.zeros(len(texts) + 1, np.int64)
    at = np.frombuffer(offsets, np.int64)[texts.offset : texts.offset + len(texts) + 1]
    return np.frombuffer(data, np.uint8)[at[0] : at[-1]], at - at[0]


def slices(batch: pa.RecordBatch, column: str, max_bytes: int = 1 << 22) -> Iterator[pa.RecordBatch]:
    """The batch in runs of rows whose texts have about ``max_bytes`` together."""
    _, at = utf8(batch.column(column))
    start = 0
    while start < len(batch):
        stop = max(start + 1, int(np.searchsorted(at, at[start] + max_bytes, "right")) - 1)
        yield batch.slice(start, stop - start)
        start = stop


def word_hashes(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """A hash for each word of each text, in order, and the n + 1 offsets of the texts' words."""
    found, starts = [np.zeros(0, np.uint64)], [np.zeros(0, np.int64)]
    lo = 0
    while lo < len(data):
        hi = min(lo + _BLOCK, len(data))
        if hi < len(data):  # end behind a space or at the end of a text, where one is near
            gaps = np.flatnonzero(_space[data[lo:hi]])
            ends = offsets[np.searchsorted(offsets, hi, "right") - 1]
            cut = max(lo + int(gaps[-1]) + 1 if len(gaps) else lo, int(ends))
            hi = cut if cut > lo else _word_end(data, offsets, hi)
        part = data[lo:hi]
        inside = ~_space[part]
        edges = offsets[np.searchsorted(offsets, lo, "left") : np.searchsorted(offsets, hi, "left")] - lo
        first = inside.copy()
        first[1:] &= ~inside[:-1]
        first[edges] = inside[edges]
        last = inside.copy()
        last[:-1] &= ~inside[1:]
        inner = edges[edges > 0] - 1
        last[inner] = inside[inner]
        a, b = np.flatnonzero(first), np.flatnonzero(last)
        if len(part) > _BLOCK:  # a single word longer than a block
            h = np.array([_long_word(part[i : j + 1]) for i, j in zip(a, b)], np.uint64)
        else:
            total = np.concatenate((np.zeros(1, np.uint64), np.cumsum(_code[part] * _up[: len(part)], dtype=np.uint64)))
            h = (total[b + 1] - total[a]) * _down[a]
        found.append(mix(h))
        starts.append(a + lo)
        lo = hi
    return np.concatenate(found), np.searchsorted(np.concatenate(starts), offsets, "left")


def _word_end(data: np.ndarray, offsets: np.ndarray, at: int) -> int:
    """End of the word or text that reaches past ``at``."""
    text_end = int(offsets[np.searchsorted(offsets, at, "left")])
    while at < text_end:
        gaps = np.flatnonzero(_space[data[at : min(at + _BLOCK, text_end)]])
        if len(gaps):
            return at + int(gaps[0])
        at = min(at + _BLOCK, text_end)
    return text_end


def _long_word(word: np.ndarray) -> int:
    total, scale = 0, 1
    for i in range(0, len(word), _BLOCK):
        part = word[i : i + _BLOCK]
        total += int(np.sum(_code[part] * _up[: len(part)], dtype=np.uint64)) * scale
        scale = scale * pow(_BASE, _BLOCK, 1 << 64) & _MASK
    return total & _MASK


def shingle_hashes(words: np.ndarray, offsets: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
    """A hash for each run of ``width`` words of each text, repeats included, and their offsets.

    A text of fewer words has one shingle, the whole sequence; one without words has none.
    """
    n = np.diff(offsets)
    count = np.where(n >= width, n - width + 1, np.minimum(n, 1))
    ends = np.concatenate(([0], np.cumsum(count)))
    at = np.arange(ends[-1]) + np.repeat(offsets[:-1] - ends[:-1], count)
    short = np.repeat(n < width, count)
    size = np.repeat(np.minimum(n, width), count)
    out = size.astype(np.uint64)
    padded = np.concatenate((words, np.zeros(width, np.uint64)))
    for k in range(width):
        word = padded[at + k]
        if short.any():
            word = np.where(k < size, word, np.uint64(0))
        out = (out ^ word) * np.uint64(0xD6E8FEB86659FD93)
        out ^= out >> np.uint64(32)
    return mix(out), ends


def distinct_sets(shingles: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Each text's distinct shingles in ascending order, and their offsets."""
    sets = [np.unique(shingles[a:b]) for a, b in zip(offsets[:-1], offsets[1:])]
    ends = np.concatenate(([0], np.cumsum([len(s) for s in sets], dtype=np.int64))).astype(np.int64)
    return (np.concatenate(sets) if sets else shingles[:0]), ends
