"""Words and lines of many texts at once, as NumPy arrays.

Tasks receive texts as Arrow columns. These helpers work on the column's byte
buffer, so a word costs a few array steps instead of a Python object. A word is
named by a 64-bit hash. Documents are taken in slices of a few megabytes; one
longer document makes a slice of its own.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SLICE_BYTES = 1 << 20
BLOCK_BYTES = 1 << 18
U64 = np.uint64

_GENERATOR = np.random.Generator(np.random.PCG64(20240229))
_BYTE_VALUES = _GENERATOR.integers(1, 2**63, 256, dtype=np.uint64) * U64(2) + U64(1)
_BASE = 0x9E3779B97F4A7C15 | 1


def _powers(base: int, n: int) -> np.ndarray:
    out = np.full(n, base, dtype=np.uint64)
    out[0] = 1
    return np.multiply.accumulate(out)


_POWERS = _powers(_BASE, 2 * BLOCK_BYTES)
_INVERSE_POWERS = _powers(pow(_BASE, -1, 2**64), 2 * BLOCK_BYTES)
_GRAM = _powers(0xD6E8FEB86659FD93 | 1, 64)


def _byte_table(is_separator) -> np.ndarray:
    return np.array([not is_separator(b) for b in range(256)])


#: Bytes that belong to words parted by ASCII white space.
SPACED_WORDS = _byte_table(lambda b: b == 0x20 or 0x09 <= b <= 0x0D)
#: Bytes of words made of ASCII letters and digits and of all other characters beyond ASCII.
LETTER_WORDS = _byte_table(lambda b: b < 0x80 and not chr(b).isalnum())
#: ASCII capitals as small letters, other bytes as they are.
LOWER = np.array([b + 32 if 65 <= b <= 90 else b for b in range(256)], dtype=np.uint8)
_FOLDED_VALUES = _BYTE_VALUES[LOWER]


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values one to one, so that any of their bits can be used."""
    x = (x ^ (x >> U64(33))) * U64(0xFF51AFD7ED558CCD)
    x = (x ^ (x >> U64(33))) * U64(0xC4CEB9FE1A85EC53)
    return x ^ (x >> U64(33))


def buffers(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The texts' bytes and the offsets at which they begin and end; null is empty."""
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    if texts.null_count:
        texts = pc.fill_null(texts, "")
    kind = np.int64 if pa.types.is_large_string(texts.type) else np.int32
    if not len(texts):
        return np.empty(0, np.uint8), np.zeros(1, np.int64)
    _, offsets, data = texts.buffers()
    at = np.frombuffer(offsets, dtype=kind)[texts.offset : texts.offset + len(texts) + 1].astype(np.int64)
    whole = np.frombuffer(data, dtype=np.uint8) if data is not None else np.empty(0, np.uint8)
    return whole[at[0] : at[-1]], at - at[0]


@dataclass
class Words:
    """Words of the texts ``first`` to ``first + len(counts)`` of a column."""

    first: int
    counts: np.ndarray
    hashes: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    data: np.ndarray
    offsets: np.ndarray

    @property
    def text_of(self) -> np.ndarray:
        """The text of each word, counted from ``first``."""
        return np.repeat(np.arange(len(self.counts)), self.counts)

    @property
    def bounds(self) -> np.ndarray:
        """Where each text's words begin and end."""
        return np.concatenate(([0], np.cumsum(self.counts)))


def slices(data: np.ndarray, offsets: np.ndarray, most: int = SLICE_BYTES) -> Iterator[tuple[int, int]]:
    """Runs of whole texts of up to ``most`` bytes, or of one longer text."""
    first, n = 0, len(offsets) - 1
    while first < n:
        last = max(first + 1, int(np.searchsorted(offsets, offsets[first] + most, "right")) - 1)
        yield first, min(last, n)
        first = min(last, n)


def _hash_ranges(data: np.ndarray, starts: np.ndarray, ends: np.ndarray, values: np.ndarray) -> np.ndarray:
    out, i, n = np.empty(len(starts), np.uint64), 0, len(starts)
    while i < n:
        low = starts[i]
        j = int(np.searchsorted(ends, low + BLOCK_BYTES, "right"))
        if j <= i:  # a single word longer than a block
            small = LOWER[data[low : ends[i]]] if values is _FOLDED_VALUES else data[low : ends[i]]
            out[i] = int.from_bytes(hashlib.blake2b(small.tobytes(), digest_size=8).digest(), "little")
            i += 1
            continue
        block = values[data[low : ends[j - 1]]]
        block *= _POWERS[: len(block)]
        sums = np.empty(len(block) + 1, np.uint64)
        sums[0] = 0
        np.cumsum(block, out=sums[1:])
        s = starts[i:j] - low
        out[i:j] = (sums[ends[i:j] - low] - sums[s]) * _INVERSE_POWERS[s]
        i = j
    return mix(out)


def words(texts: pa.Array, kind: np.ndarray = SPACED_WORDS, fold: bool = True, most: int = SLICE_BYTES) -> Iterator[Words]:
    """Words of all texts, slice by slice; ``fold`` reads A-Z as a-z."""
    data, offsets = buffers(texts)
    values = _FOLDED_VALUES if fold else _BYTE_VALUES
    for first, last in slices(data, offsets, most):
        at = offsets[first : last + 1] - offsets[first]
        part = data[offsets[first] : offsets[last]]
        inside = np.zeros(len(part) + 1, bool)
        inside[:-1] = kind[part]
        begins = at[:-1][at[:-1] < len(part)]
        opens = inside[:-1].copy()
        opens[1:] &= ~inside[:-2]
        opens[begins] = inside[begins]
        closes = inside[:-1] & ~inside[1:]
        closes[begins[begins > 0] - 1] = inside[begins[begins > 0] - 1]
        starts, ends = np.flatnonzero(opens), np.flatnonzero(closes) + 1
        counts = np.diff(np.searchsorted(starts, at))
        yield Words(first, counts, _hash_ranges(part, starts, ends, values), starts, ends, part, at)


def grams(hashes: np.ndarray, n: int) -> np.ndarray:
    """A hash for every ``n`` successive words, whichever texts they are in."""
    m = max(0, len(hashes) - n + 1)
    out = np.full(m, U64(n), np.uint64)
    for i in range(n):
        out += hashes[i : i + m] * _GRAM[i + 1]
    return mix(out)


def text_grams(found: Words, n: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hashes of all ``n``-word shingles, their texts and first words.

    A text of fewer words has its whole sequence as its one shingle; a text
    without words has none.
    """
    counts, bounds = found.counts, found.bounds
    full = np.maximum(counts - n + 1, 0)
    owner = np.repeat(np.arange(len(counts)), full)
    first = np.arange(len(owner)) - np.repeat(np.cumsum(full) - full, full) + bounds[owner]
    out = grams(found.hashes, n)[first] if len(first) else np.empty(0, np.uint64)
    short = np.flatnonzero((counts > 0) & (counts < n))
    if len(short):
        whole = np.array([grams(found.hashes[bounds[i] : bounds[i + 1]], int(counts[i]))[0] for i in short], np.uint64)
        out, owner, first = np.concatenate((out, whole)), np.concatenate((owner, short)), np.concatenate((first, bounds[short]))
        order = np.argsort(owner, kind="stable")
        out, owner, first = out[order], owner[order], first[order]
    return out, owner, first


def sliding(values: np.ndarray, size: int, pick) -> np.ndarray:
    """The smallest or largest of every ``size`` successive values."""
    width = 1
    while width < size:
        step = min(width, size - width)
        values = pick(values[:-step], values[step:])
        width += step
    return values


def heaviest(keys: np.ndarray, counts: np.ndarray, most: int) -> tuple[np.ndarray, np.ndarray]:
    """Add up equal keys. Beyond ``most`` keys, all lose what the next one has.

    Such summaries can be merged in any order; a count falls short by at most the
    number of words over ``most``, so no frequent word is missed.
    """
    keys, at = np.unique(keys, return_inverse=True)
    counts = np.bincount(at, weights=counts).astype(np.int64)
    if len(keys) > most:
        counts = counts - np.partition(counts, len(counts) - most - 1)[len(counts) - most - 1]
        keys, counts = keys[counts > 0], counts[counts > 0]
    return keys, counts


def signed(x: np.ndarray) -> pa.Array:
    """64-bit hashes as Spark's ``bigint``."""
    return pa.array(np.ascontiguousarray(x).view(np.int64))


def list_array(values: pa.Array | np.ndarray, counts: np.ndarray) -> pa.ListArray:
    """One list for each count, cut from ``values`` in order."""
    at = np.concatenate(([0], np.cumsum(counts))).astype(np.int32)
    return pa.ListArray.from_arrays(pa.array(at), values if isinstance(values, pa.Array) else pa.array(values))
