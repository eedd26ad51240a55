"""Splitting and hashing the words of whole Arrow batches at once."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa

#: Bytes hashed at a time, to bound memory; longer texts are cut between words.
BLOCK = 1 << 20

_PRIME = np.uint64(0x9E3779B97F4A7C15)


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over the whole 64-bit value."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


class Alphabet(NamedTuple):
    """What each byte counts as, and the kind of word it belongs to; bytes of
    kind 0 separate words, and so does a change of kind."""

    value: np.ndarray
    kind: np.ndarray


def _alphabet(fold_case: bool, marks: bool) -> Alphabet:
    value, kind = np.arange(256, dtype=np.uint8), np.zeros(256, np.uint8)
    if marks:
        kind[:] = 2
        kind[[0x20, *range(0x09, 0x0E)]] = 0
    for low, high in ((0x30, 0x39), (0x41, 0x5A), (0x61, 0x7A), (0x80, 0xFF)):
        kind[low : high + 1] = 1
    if fold_case:
        value[0x41:0x5B] = value[0x61:0x7B]
    return Alphabet(value, kind)


#: Runs of digits, letters whatever their case, and bytes beyond ASCII.
WORDS = _alphabet(fold_case=True, marks=False)
#: The same with case kept, and runs of punctuation as words of their own.
WORDS_AND_MARKS = _alphabet(fold_case=False, marks=True)

_BYTE = mix(np.arange(1, 257, dtype=np.uint64) * _PRIME)
_powers: dict[str, np.ndarray] = {}


def powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    """The first ``n`` powers of an odd number modulo 2^64, and their inverses."""
    if len(_powers.get("up", ())) < n:
        size = max(n, 2 * BLOCK)
        for name, base in (("up", int(_PRIME)), ("down", pow(int(_PRIME), -1, 1 << 64))):
            steps = np.full(size, base, np.uint64)
            steps[0] = 1
            _powers[name] = np.cumprod(steps)
    return _powers["up"][:n], _powers["down"][:n]


def hashed_words(texts: pa.Array, alphabet: Alphabet = WORDS) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """``(bounds, hashes)`` for slices of whole texts, in order.

    ``hashes`` are 64-bit hashes of the words; those of a slice's text ``i``
    lie from ``bounds[i]`` to ``bounds[i + 1]``.  Null is an empty text.
    """
    texts = texts.fill_null(b"")
    offsets = np.frombuffer(texts.buffers()[1], np.int32)[texts.offset : texts.offset + len(texts) + 1].astype(np.int64)
    data = np.frombuffer(texts.buffers()[2] or b"", np.uint8)
    row = 0
    while row < len(texts):
        last = max(row + 1, int(np.searchsorted(offsets, offsets[row] + BLOCK, "right")) - 1)
        part = data[offsets[row] : offsets[last]]
        kinds = alphabet.kind[part]
        edges = offsets[row : last + 1] - offsets[row]
        hashes, starts = [], []
        at = 0
        while at < len(part):
            end = _block_end(kinds, at)
            h, s = _hash_block(alphabet.value[part[at:end]], kinds[at:end], edges - at)
            hashes.append(h)
            starts.append(s + at)
            at = end
        every = np.concatenate(starts) if starts else np.empty(0, np.int64)
        yield np.searchsorted(every, edges), np.concatenate(hashes) if hashes else np.empty(0, np.uint64)
        row = last


def _block_end(kinds: np.ndarray, at: int) -> int:
    """The end of a block from ``at`` that cuts no word, unless one is longer."""
    end = at
    while (end := end + BLOCK) < len(kinds):
        gaps = np.flatnonzero(kinds[end - BLOCK : end] == 0)
        if len(gaps):
            return end - BLOCK + int(gaps[-1]) + 1
    return len(kinds)


def _hash_block(folded: np.ndarray, kinds: np.ndarray, edges: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hashes and starts of the words of a block; ``edges`` end words too."""
    inside, changes = kinds > 0, np.ones(len(kinds) + 1, bool)
    changes[1:-1] = kinds[1:] != kinds[:-1]
    changes[edges[(edges > 0) & (edges < len(kinds))]] = True
    opens, closes = inside & changes[:-1], inside & changes[1:]
    starts, ends = np.flatnonzero(opens), np.flatnonzero(closes) + 1
    return byte_sums(folded)(starts, ends), starts


def byte_sums(data: np.ndarray) -> Callable[[np.ndarray, np.ndarray], np.ndarray]:
    """A function that hashes any stretches ``(starts, ends)`` of the bytes;
    equal bytes get equal hashes wherever they stand."""
    up, down = powers(len(data) + 1)
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(_BYTE[data] * up[:-1], out=sums[1:])
    return lambda starts, ends: mix((sums[ends] - sums[starts]) * down[starts])


def grams(hashes: np.ndarray, size: int) -> np.ndarray:
    """A hash for every ``size`` consecutive values."""
    count = max(0, len(hashes) - size + 1)
    total = np.zeros(count, np.uint64)
    for i in range(size):
        total = total * _PRIME + hashes[i : i + count]
    return mix(total)
