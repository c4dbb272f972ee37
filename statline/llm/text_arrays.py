"""Whole batches of text as numpy arrays of UTF-8 bytes.

The Python operators of this package get Arrow batches. An Arrow string column is
already one run of bytes plus offsets, so words, hashes and counts of all its texts are
found with a few array operations and no loop over texts. Batches are worked on in
blocks of half a megabyte, which bounds memory; a longer text is a block of its own.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

BLOCK_BYTES = 1 << 19
LONG_SPAN = 512

#: Space and the control characters tab to carriage return.
IS_SPACE = np.zeros(256, dtype=bool)
IS_SPACE[[0x20, *range(0x09, 0x0E)]] = True

LOWER_ASCII = np.arange(256, dtype=np.uint8)
LOWER_ASCII[ord("A"):ord("Z") + 1] += 32

_KEEP = np.array([(1 << (8 * n)) - 1 for n in range(8)] + [2**64 - 1], dtype=np.uint64)
_ODD_1 = np.uint64(0x9E3779B97F4A7C15)
_ODD_2 = np.uint64(0xD6E8FEB86659FD93)
_HALF = np.uint64(32)


@dataclass
class TextBlock:
    """Texts ``first`` to ``last`` of a batch; text i lies at ``bounds[i]:bounds[i + 1]`` of ``data``."""

    first: int
    last: int
    data: np.ndarray
    bounds: np.ndarray

    def starts_mask(self) -> np.ndarray:
        """True where a non-empty text begins."""
        mask = np.zeros(len(self.data) + 1, dtype=bool)
        mask[self.bounds] = True
        return mask[:-1]


def text_blocks(column: pa.Array, max_bytes: int = BLOCK_BYTES) -> Iterator[TextBlock]:
    """Cut a string column into blocks of whole texts; a null text counts as empty."""
    column = pc.fill_null(column, "").cast(pa.large_string())
    if len(column) == 0:
        return
    offsets = np.frombuffer(column.buffers()[1], dtype=np.int64)[column.offset:column.offset + len(column) + 1]
    raw = column.buffers()[2]
    data = np.frombuffer(raw, dtype=np.uint8) if raw is not None and raw.size else np.zeros(0, np.uint8)
    first = 0
    while first < len(column):
        last = int(np.searchsorted(offsets, offsets[first] + max_bytes, side="right")) - 1
        last = min(max(last, first + 1), len(column))
        yield TextBlock(first, last, data[offsets[first]:offsets[last]], offsets[first:last + 1] - offsets[first])
        first = last


def word_spans(block: TextBlock, between: np.ndarray = IS_SPACE) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Starts and ends of the words (runs without white space, or the bytes set in ``between``), and where each text's words begin.

    Text i has the words ``first[i]`` to ``first[i + 1]``.
    """
    inside = ~between[block.data]
    fresh = block.starts_mask()
    before = np.empty_like(inside)
    before[:1] = False
    before[1:] = inside[:-1]
    starts = np.flatnonzero(inside & (~before | fresh))
    ended = np.append(before & (~inside | fresh), inside[-1:])
    ends = np.flatnonzero(ended)
    return starts, ends, np.searchsorted(starts, block.bounds)


def mix(values: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values."""
    values = (values ^ (values >> _HALF)) * _ODD_2
    return values ^ (values >> _HALF)


def hash_spans(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """64-bit hash of every span, read eight bytes at a time for all spans together."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    eights = np.ndarray(shape=(len(data) + 1,), dtype="<u8", buffer=padded, strides=(1,))
    lengths = ends - starts
    hashes = lengths.astype(np.uint64) * _ODD_1
    active = np.flatnonzero(lengths <= LONG_SPAN)
    at, left = starts[active], lengths[active]
    whole = True
    while len(active):
        part = eights[at] & _KEEP[np.minimum(left, 8)]
        if whole and len(active) == len(hashes):
            hashes = mix(hashes ^ part) * _ODD_1
        else:
            hashes[active] = mix(hashes[active] ^ part) * _ODD_1
        more = left > 8
        active, at, left, whole = active[more], at[more] + 8, left[more] - 8, False
    for i in np.flatnonzero(lengths > LONG_SPAN):
        digest = hashlib.blake2b(data[starts[i]:ends[i]].tobytes(), digest_size=8).digest()
        hashes[i] = np.frombuffer(digest, dtype=np.uint64)[0]
    return hashes


def ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The indexes ``starts[i]`` to ``starts[i] + lengths[i]`` of all i, one after another."""
    ends = np.cumsum(lengths)
    total = int(ends[-1]) if len(ends) else 0
    return np.repeat(starts - (ends - lengths), lengths) + np.arange(total)


class SpanEncoder:
    """Token ids of text spans; each distinct span goes through the tokenizer once.

    ``encode`` turns a list of strings into the ids of all of them, joined, and the number
    of ids of each. What is known is dropped when more than ``max_known`` spans or 16 times
    as many ids have gathered, so memory stays bounded.
    """

    def __init__(self, encode: Callable[[list[str]], tuple[np.ndarray, np.ndarray]], max_known: int = 3_000_000):
        self.encode, self.max_known = encode, max_known
        self.reset()

    def reset(self) -> None:
        self.hashes = np.zeros(0, dtype=np.uint64)  # sorted; span k has lengths[k] ids from begins[k] on
        self.begins = np.zeros(0, dtype=np.int64)
        self.lengths = np.zeros(0, dtype=np.int32)
        self.ids = np.zeros(1 << 16, dtype=np.int32)
        self.n_ids = 0

    def _learn(self, hashes: np.ndarray, texts: list[str]) -> None:
        ids, lengths = self.encode(texts)
        while len(self.ids) < self.n_ids + len(ids):
            self.ids = np.concatenate([self.ids, np.zeros_like(self.ids)])
        self.ids[self.n_ids:self.n_ids + len(ids)] = ids
        at = np.searchsorted(self.hashes, hashes)
        self.begins = np.insert(self.begins, at, self.n_ids + np.cumsum(lengths) - lengths)
        self.lengths = np.insert(self.lengths, at, lengths)
        self.hashes = np.insert(self.hashes, at, hashes)
        self.n_ids += len(ids)

    def __call__(self, data: np.ndarray, starts: np.ndarray, ends: np.ndarray,
                 hashes: np.ndarray, prefix: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all spans, joined, and the number of ids of each.

        ``prefix`` marks spans that get a leading space before they are encoded.
        """
        if len(self.hashes) > self.max_known or self.n_ids > 16 * self.max_known:
            self.reset()
        if prefix is not None:
            hashes = np.where(prefix, hashes ^ _ODD_2, hashes)
        distinct, first, which = np.unique(hashes, return_index=True, return_inverse=True)
        at = np.searchsorted(self.hashes, distinct)
        new = np.ones(len(distinct), dtype=bool)
        inside = at < len(self.hashes)
        new[inside] = self.hashes[at[inside]] != distinct[inside]
        if new.any():
            raw = data.tobytes()
            own = first[new]
            lead = prefix[own].tolist() if prefix is not None else [False] * len(own)
            self._learn(distinct[new], [" " * x + raw[a:b].decode() for x, a, b in
                                        zip(lead, starts[own].tolist(), ends[own].tolist())])
            at = np.searchsorted(self.hashes, distinct)
        slots = at[which]
        lengths = self.lengths[slots].astype(np.int64)
        return self.ids[ranges(self.begins[slots], lengths)], lengths


def joined(lists: Sequence[Sequence[int]]) -> tuple[np.ndarray, np.ndarray]:
    """Lists of ids as one array and the length of each."""
    lengths = np.fromiter(map(len, lists), dtype=np.int64, count=len(lists))
    return np.fromiter((i for ids in lists for i in ids), dtype=np.int32, count=int(lengths.sum())), lengths
