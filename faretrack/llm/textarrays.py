"""Words of a column of texts as numpy arrays, without a Python object per word.

Arrow hands a task its texts as one UTF-8 buffer with offsets. The functions here find
the words in that buffer and give each a 64-bit hash, so shingles, windows and sketches
are array operations. Equal words have equal hashes in every task of every job.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa

# Texts are worked on in slices of about this many bytes, so memory stays bounded by the
# longest single text, not by the number of rows in an Arrow batch.
SLICE_BYTES = 1 << 17

_BASE = 0x9E3779B97F4A7C15
_MASK = (1 << 64) - 1


class Words(NamedTuple):
    """Words of several texts: hash, first and end byte, and each text's first word."""

    hashes: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    bounds: np.ndarray  # text i has the words bounds[i]:bounds[i + 1]

    def owners(self) -> np.ndarray:
        """The index of the text that each word belongs to."""
        return np.repeat(np.arange(len(self.bounds) - 1), np.diff(self.bounds))


def byte_table(separators: bytes) -> np.ndarray:
    """Which of the 256 byte values belong to words, given the bytes that separate them."""
    table = np.ones(256, dtype=bool)
    table[list(separators)] = False
    return table


# Words are runs of anything but ASCII white space.
BLANK_SEPARATED = byte_table(b" \t\n\v\f\r")


def mix(values: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values, so that sums and products of them hash well."""
    values = values ^ (values >> np.uint64(30))
    values *= np.uint64(0xBF58476D1CE4E5B9)
    values ^= values >> np.uint64(27)
    values *= np.uint64(0x94D049BB133111EB)
    values ^= values >> np.uint64(31)
    return values


@lru_cache(maxsize=8)
def _powers(size: int, inverse: bool) -> np.ndarray:
    base = pow(_BASE, -1, 1 << 64) if inverse else _BASE
    out = np.full(size, base, dtype=np.uint64)
    out[0] = 1
    return np.multiply.accumulate(out)


def _power_table(size: int, inverse: bool) -> np.ndarray:
    return _powers(1 << max(16, int(size).bit_length()), inverse)


def range_hashes(values: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A hash of each slice values[start:end]; equal slices hash alike wherever they lie."""
    sums = np.zeros(len(values) + 1, dtype=np.uint64)
    np.cumsum(values * _power_table(len(values), False)[:len(values)], out=sums[1:])
    return mix((sums[ends] - sums[starts]) * _power_table(len(values), True)[starts])


_PRIME = (1 << 31) - 1
_PRIME_BASES = (1_000_003, 48_271)


@lru_cache(maxsize=8)
def _prime_powers(bits: int, base: int) -> np.ndarray:
    powers = np.ones(1, dtype=np.uint64)
    for _ in range(bits):
        powers = np.concatenate([powers, powers * np.uint64(pow(base, len(powers), _PRIME)) % np.uint64(_PRIME)])
    return powers


def prime_hashes(values: np.ndarray, starts: np.ndarray, ends: np.ndarray, base: int) -> np.ndarray:
    """31-bit hashes of slices modulo a prime, so what collides in ``range_hashes`` does not collide here too."""
    bits, prime = max(16, int(len(values)).bit_length()), np.uint64(_PRIME)
    sums = np.zeros(len(values) + 1, dtype=np.uint64)
    np.cumsum((values + np.uint64(1)) % prime * _prime_powers(bits, base)[:len(values)] % prime, out=sums[1:])
    return (sums[ends] - sums[starts]) % prime * _prime_powers(bits, pow(base, -1, _PRIME))[starts] % prime


def window_checks(data: np.ndarray, words: "Words", first: np.ndarray, size: int) -> np.ndarray:
    """A second hash of windows of ``size`` words, made from their letters and not from the words' first hashes."""
    checks = np.zeros(len(first), dtype=np.uint64)
    for base in _PRIME_BASES:
        named = prime_hashes(data.astype(np.uint64), words.starts, words.ends, base)
        checks = (checks << np.uint64(31)) | prime_hashes(named, first, first + size, base)
    return checks


def text_slices(column: pa.Array, slice_bytes: int = SLICE_BYTES) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """Cut a string column into row ranges: (first row, end row, UTF-8 bytes, offsets).

    A null text counts as empty. A text longer than the slice size is a slice of its own.
    """
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    column = column.cast(pa.large_string())
    if column.null_count:
        column = column.fill_null("")
    if len(column) == 0:
        return
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, dtype=np.int64)[column.offset:column.offset + len(column) + 1]
    data = np.frombuffer(data, dtype=np.uint8) if data is not None else np.zeros(0, np.uint8)
    row = 0
    while row < len(column):
        end = int(np.searchsorted(offsets, offsets[row] + slice_bytes, side="right")) - 1
        end = min(max(end, row + 1), len(column))
        yield row, end, data[offsets[row]:offsets[end]], offsets[row:end + 1] - offsets[row]
        row = end


def find_words(data: np.ndarray, offsets: np.ndarray, in_word: np.ndarray = BLANK_SEPARATED) -> Words:
    """Words of the texts in a slice; a word never crosses from one text into the next."""
    inside = in_word[data]
    before = np.zeros(len(data) + 1, dtype=bool)
    before[1:] = inside
    after = np.zeros(len(data) + 1, dtype=bool)
    after[:-1] = inside
    before[offsets] = False
    after[offsets] = False
    starts = np.flatnonzero(inside & ~before[:-1])
    ends = np.flatnonzero(inside & ~after[1:]) + 1
    hashes = range_hashes(data.astype(np.uint64) + np.uint64(1), starts, ends)
    return Words(hashes, starts, ends, np.searchsorted(starts, offsets))


class Windows(NamedTuple):
    """Runs of consecutive words: hash, first word, and the index of the text."""

    hashes: np.ndarray
    first: np.ndarray
    owner: np.ndarray


def word_windows(words: Words, size: int, short: bool = True) -> Windows:
    """Every run of ``size`` words in each text; with ``short``, a text of fewer words is one run."""
    owners = words.owners()
    end_of_text = words.bounds[1:][owners] if len(owners) else owners
    first = np.arange(len(owners))
    full = first + size <= end_of_text
    if short:
        full |= first == words.bounds[:-1][owners]
    first = first[full]
    ends = np.minimum(first + size, end_of_text[full])
    return Windows(range_hashes(words.hashes, first, ends), first, owners[full])
