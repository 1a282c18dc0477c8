"""Token ids of whole text columns, from public tokenizer files.

Most of a large corpus consists of pieces seen before. Texts are therefore cut where the tokenizer
cuts them in any case, and each distinct piece is encoded once in a worker. The ids are those that
the tokenizers library gives for the whole text.
"""

from __future__ import annotations

import os
import re
from array import array
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer

from propcast.llm.words import LOWER, SPACE, Texts, hash_spans, slices

CACHED = 500_000  # distinct pieces that a worker remembers before it starts afresh
AT_ONCE = 2048  # pieces given to the tokenizer together; its results are far larger than their ids
SLOTS = 1 << 21  # pieces that are found without a search

# Classes of bytes between which both kinds of tokenizer cut: space, letter, digit, other.
KIND = np.full(256, 3, np.uint8)
KIND[SPACE] = 0
KIND[[*range(0x41, 0x5B), *range(0x61, 0x7B), *range(0x80, 0x100)]] = 1
KIND[0x30:0x3A] = 2

# Bytes that keep a word whole: apostrophes (contractions), angle brackets (control tokens) and
# all beyond ASCII but the letters that start with 0xC3.
WHOLE = np.zeros(256, bool)
WHOLE[[0x27, 0x3C, *range(0xC0, 0xC3), *range(0xC4, 0x100)]] = True

#: White space beyond ASCII.
WIDE_SPACE = re.compile(rb"\xc2[\x85\xa0]|\xe1\x9a\x80|\xe2\x80[\x80-\x8a\xa8\xa9\xaf]|\xe2\x81\x9f|\xe3\x80\x80")


class Encoder:
    """Encodes slices of text with one tokenizer file.

    spaces says whether white space is part of the tokens (byte-level tokenizers) or dropped
    (tokenizers that lower-case words and mark their ends).
    """

    def __init__(self, path: str, spaces: bool) -> None:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # every core has a task; threads would only take memory
        self.tokenizer, self.spaces = Tokenizer.from_file(path), spaces
        self.clear()

    def clear(self) -> None:
        self.known: dict[int, int] = {}
        self.ids, self.ends = array("i"), array("q", [0])
        self.slot_hash, self.slot_place = np.zeros(SLOTS, np.uint64), np.zeros(SLOTS, np.int32)

    def pieces(self, texts: Texts) -> tuple[np.ndarray, np.ndarray]:
        """Start and end of the pieces that are encoded by themselves."""
        data, kind = texts.data, KIND[texts.data]
        opens = np.ones(len(data) + 1, bool)
        opens[1:-1] = kind[1:] != kind[:-1]
        whole = WHOLE[data]
        lead = np.flatnonzero(data[:-1] == 0xC3)
        whole[lead[np.isin(data[lead + 1], (0x97, 0xB7))]] = True
        edge = np.ones(len(data) + 1, bool)
        edge[1:-1] = (kind[1:] == 0) != (kind[:-1] == 0)
        edge[texts.offsets] = opens[texts.offsets] = True
        if whole.any():
            edges = np.flatnonzero(edge)
            hit = np.unique(np.searchsorted(edges, np.flatnonzero(whole), "right"))
            for a, b in zip(edges[hit - 1].tolist(), edges[hit].tolist(), strict=True):
                opens[a + 1 : b] = False
        if self.spaces:
            # the last of some spaces goes to the word behind them, or stands alone if it isn't a blank
            inner = edge[1:-1] & (kind[:-1] == 0) & (kind[1:] != 0)
            inner[texts.offsets[(texts.offsets > 0) & (texts.offsets < len(data))] - 1] = False
            last = np.flatnonzero(inner)
            opens[last] = True
            opens[last[data[last] == 0x20] + 1] = False
            for i in {int(np.searchsorted(texts.offsets, m.start(), "right")) for m in WIDE_SPACE.finditer(data)}:
                opens[texts.offsets[i - 1] + 1 : texts.offsets[i]] = False
        starts = np.flatnonzero(opens[:-1])
        ends = np.r_[starts[1:], len(data)]
        if not self.spaces:
            filled = kind[starts] != 0
            starts, ends = starts[filled], ends[filled]
        return starts, ends

    def places(self, hashes: np.ndarray, texts: Texts, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Where the ids of each piece are kept; pieces not met before are encoded first."""
        slots = (hashes & np.uint64(SLOTS - 1)).astype(np.int64)
        place = self.slot_place[slots].astype(np.int64)
        rest = np.flatnonzero(self.slot_hash[slots] != hashes)
        if not len(rest):
            return place
        distinct, first, inverse = np.unique(hashes[rest], return_index=True, return_inverse=True)
        if len(self.known) > CACHED:
            self.clear()
            return self.places(hashes, texts, starts, ends)
        known, keys = self.known, distinct.tolist()
        new = [i for i, key in enumerate(keys) if key not in known]
        if new:
            data = texts.data.tobytes()
            for some in (new[i : i + AT_ONCE] for i in range(0, len(new), AT_ONCE)):
                at = rest[first[some]]
                strings = [data[a:b].decode() for a, b in zip(starts[at].tolist(), ends[at].tolist(), strict=True)]
                for i, code in zip(some, self.tokenizer.encode_batch_fast(strings, add_special_tokens=False), strict=True):
                    known[keys[i]] = len(self.ends) - 1
                    self.ids.extend(code.ids)
                    self.ends.append(len(self.ids))
        found = np.fromiter(map(known.__getitem__, keys), np.int64, len(keys))
        place[rest] = found[inverse]
        own = (distinct & np.uint64(SLOTS - 1)).astype(np.int64)
        free = self.slot_hash[own] == 0
        self.slot_hash[own[free]], self.slot_place[own[free]] = distinct[free], found[free]
        return place

    def encode(self, texts: Texts) -> tuple[np.ndarray, np.ndarray]:
        """All ids of the texts, and for each text the number of ids before it."""
        if not len(texts.data):
            return np.zeros(0, np.int32), np.zeros(len(texts.offsets), np.int64)
        starts, ends = self.pieces(texts)
        hashes = hash_spans(texts.data if self.spaces else LOWER[texts.data], starts, ends)
        place = self.places(hashes, texts, starts, ends)
        bounds = np.frombuffer(self.ends, np.int64)
        begin, size = bounds[place], bounds[place + 1] - bounds[place]
        done = np.r_[0, np.cumsum(size)]
        ids = np.frombuffer(self.ids, np.int32)[np.arange(done[-1]) + np.repeat(begin - done[:-1], size)] if done[-1] else np.zeros(0, np.int32)
        return ids.copy(), done[np.searchsorted(starts, texts.offsets)]


@lru_cache(2)
def encoder(path: str, spaces: bool) -> Encoder:
    """A worker's encoder for a tokenizer file."""
    return Encoder(path, spaces)


def token_ids(column: pa.Array, path: str, spaces: bool, end: int) -> Iterator[np.ndarray]:
    """The ids of each text of a column, with the id end behind them. Null texts have only that."""
    use = encoder(path, spaces)
    for texts in slices(column):
        ids, bounds = use.encode(texts)
        ids = np.insert(ids, bounds[1:], end)
        bounds = bounds + np.arange(len(bounds))
        for a, b in zip(bounds.tolist(), bounds[1:].tolist(), strict=False):
            yield ids[a:b]
