"""Words of Arrow text columns, cut and hashed with numpy.

Whole batches are worked on at once: text stays in its UTF-8 buffer and words are spans of it.
A word is a run of bytes other than space, tab, line feed, vertical tab, form feed and return.
Null texts have no words.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

SLICE_BYTES = 1 << 20  # text worked on at a time, so that memory doesn't follow the batch size

SPACE = np.zeros(256, bool)
SPACE[[0x20, *range(0x09, 0x0E)]] = True
LOWER = np.arange(256, dtype=np.uint8)
LOWER[ord("A") : ord("Z") + 1] += 32

_LOW_BYTES = np.array([(1 << 8 * n) - 1 for n in range(9)], np.uint64)


def mix(h: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values (the finishing step of MurmurHash3)."""
    h = h ^ (h >> np.uint64(33))
    h *= np.uint64(0xFF51AFD7ED558CCD)
    h ^= h >> np.uint64(33)
    h *= np.uint64(0xC4CEB9FE1A85EC53)
    h ^= h >> np.uint64(33)
    return h


@dataclass
class Texts:
    """Some texts in one buffer: text i is data[offsets[i]:offsets[i + 1]]."""

    data: np.ndarray
    offsets: np.ndarray
    first: int  # position of the first text in its batch

    def __len__(self) -> int:
        return len(self.offsets) - 1


def slices(column: pa.Array | pa.ChunkedArray) -> Iterator[Texts]:
    """The texts of a string column in order, a few megabytes (at least one text) at a time."""
    done = 0
    for chunk in column.chunks if isinstance(column, pa.ChunkedArray) else [column]:
        chunk = chunk.cast(pa.large_string()).fill_null("")
        if not len(chunk):
            continue
        offsets = np.frombuffer(chunk.buffers()[1], np.int64)[chunk.offset : chunk.offset + len(chunk) + 1]
        data = np.frombuffer(chunk.buffers()[2] or b"", np.uint8)
        at = 0
        while at < len(chunk):
            to = max(at + 1, int(np.searchsorted(offsets, offsets[at] + SLICE_BYTES, "right")) - 1)
            yield Texts(data[offsets[at] : offsets[to]], offsets[at : to + 1] - offsets[at], done + at)
            at = to
        done += len(chunk)


def word_spans(texts: Texts) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start and end of every word, and for each text the number of words before it."""
    return spans_of(~SPACE[texts.data], texts.offsets)


def spans_of(inside: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Runs of True that don't cross a text's end, as word_spans returns them."""
    opens = inside.copy()
    opens[1:] &= ~inside[:-1]
    closes = inside.copy()
    closes[:-1] &= ~inside[1:]
    cuts = offsets[1:-1]
    cuts = cuts[(cuts > 0) & (cuts < len(inside))]
    opens[cuts] = inside[cuts]
    closes[cuts - 1] = inside[cuts - 1]
    starts = np.flatnonzero(opens)
    return starts, np.flatnonzero(closes) + 1, np.searchsorted(starts, offsets)


def hash_spans(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each span's bytes, eight bytes at a time."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    eights = np.ndarray(len(data) + 1, "<u8", padded, strides=(1,))
    left = ends - starts
    out = mix(left.astype(np.uint64) + np.uint64(0x9E3779B97F4A7C15))
    at, rows = starts, slice(None)
    while len(left):
        out[rows] = mix(out[rows] ^ (eights[at] & _LOW_BYTES[np.minimum(left, 8)]))
        more = np.flatnonzero(left > 8)
        rows = more if isinstance(rows, slice) else rows[more]
        at, left = at[more] + 8, left[more] - 8
    return out


def runs_of(hashes: np.ndarray, n: int) -> np.ndarray:
    """A 64-bit hash of every n neighbouring word hashes; runs across texts are included."""
    if len(hashes) < n:
        return np.zeros(0, np.uint64)
    total = np.zeros(len(hashes) - n + 1, np.uint64)
    for i in range(n):
        total *= np.uint64(0x9FB21C651E98DF25)
        total += hashes[i : len(hashes) - n + 1 + i]
    return mix(total)


def shingle_sets(texts: Texts, n: int) -> tuple[np.ndarray, np.ndarray]:
    """Each text's distinct runs of n lower-cased words as ascending hashes, and where each text's set begins.

    A text with fewer words has its whole word sequence as its only run; one without words has none.
    """
    lowered = LOWER[texts.data]
    starts, ends, first = word_spans(Texts(lowered, texts.offsets, texts.first))
    hashes = hash_spans(lowered, starts, ends)
    runs, counts = runs_of(hashes, n), np.diff(first)
    parts = []
    for at, count in zip(first.tolist(), counts.tolist(), strict=False):
        if count >= n:
            parts.append(np.sort(runs[at : at + count - n + 1]))
        elif count:
            parts.append(mix(runs_of(hashes[at : at + count], count) + np.uint64(count)))
    sizes = np.where(counts >= n, counts - n + 1, np.minimum(counts, 1))
    begins = np.r_[0, np.cumsum(sizes)]
    if not parts:
        return np.zeros(0, np.uint64), begins
    values = np.concatenate(parts)
    fresh = np.ones(len(values), bool)
    fresh[1:] = values[1:] != values[:-1]
    fresh[begins[:-1][sizes > 0]] = True
    return values[fresh], np.r_[0, np.cumsum(fresh)][begins]


def count_up(times: np.ndarray) -> np.ndarray:
    """0, 1, ... n - 1 for each n of times, one after the other."""
    return np.arange(times.sum()) - np.repeat(np.cumsum(times) - times, times)
