"""Hashes of the words of whole texts, computed on the UTF-8 bytes of an Arrow batch.

A word's hash is a polynomial over its bytes modulo 2**64, so one running sum
over a batch yields every word without building a string for any of them.
Texts are taken in slices of about a quarter of a megabyte, cut between words,
which keeps the working arrays small however long a text is.

Different long words with the same hash can be built for any polynomial modulo a
power of two. Where words decide what is dropped, ``safe`` hashes take in a
second polynomial, modulo a prime, for which that construction fails.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 1 << 64)
_SLICE = 1 << 18
_MOST_ROWS = 1000
_PRIME, _PRIME_BASE = (1 << 31) - 1, 1_220_703_125
_POWERS: dict[str, np.ndarray] = {}


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values (a bijection, so distinct values stay distinct)."""
    x = x ^ (x >> np.uint64(30))
    x = x * np.uint64(0xBF58476D1CE4E5B9)
    x = x ^ (x >> np.uint64(27))
    x = x * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def byte_table(separators: bytes) -> np.ndarray:
    """A value per byte: 0 for separators, A-Z as a-z, an odd random number for the rest."""
    values = mix(np.arange(1, 257, dtype=np.uint64)) | np.uint64(1)
    values[65:91] = values[97:123]
    values[list(separators)] = 0
    return values


#: Words are runs of anything but space, tab, line feed, vertical tab, form feed and carriage return.
WHITE_SPACE = b"\x20\x09\x0a\x0b\x0c\x0d"
SPACED_WORDS = byte_table(WHITE_SPACE)
#: Words are runs of ASCII letters, digits and non-ASCII characters.
PLAIN_WORDS = byte_table(bytes(b for b in range(128) if not chr(b).isalnum()))


def _powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    have = _POWERS.get("up")
    if have is None or len(have) < n:
        size = max(n, _SLICE + 1)
        for name, factor in (("up", _BASE), ("down", _INVERSE)):
            steps = np.full(size, factor, dtype=np.uint64)
            steps[0] = 1
            _POWERS[name] = np.cumprod(steps, dtype=np.uint64)
    return _POWERS["up"], _POWERS["down"]


def _prime_powers(n: int, factor: int) -> np.ndarray:
    """1, factor, factor ** 2, ... modulo the prime; each round doubles their number."""
    name = f"prime {factor}"
    have = _POWERS.get(name, np.ones(1, np.uint64))
    while len(have) < n:
        have = np.concatenate([have, have * np.uint64(pow(factor, len(have), _PRIME)) % np.uint64(_PRIME)])
    _POWERS[name] = have
    return have


def _residues(values: np.ndarray, begin: np.ndarray, end: np.ndarray) -> np.ndarray:
    """Per word from ``begin`` to ``end``, the polynomial over its byte values modulo the prime."""
    prime, n = np.uint64(_PRIME), len(values)
    # Each term is below 2**31, so the sums of a slice stay far below 2**64.
    sums = np.cumsum((values >> np.uint64(34)) * _prime_powers(n, _PRIME_BASE)[:n] % prime, dtype=np.uint64)
    before = np.where(begin > 0, sums[begin - 1], np.uint64(0))
    return (sums[end] - before) % prime * _prime_powers(n, pow(_PRIME_BASE, -1, _PRIME))[begin] % prime


def _slice_hashes(raw: np.ndarray, breaks: np.ndarray, table: np.ndarray, stems: tuple[int, ...],
                  safe: bool = False) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of ``raw`` and where their words begin; no word crosses a position in ``breaks``."""
    up, down = _powers(len(raw))
    values = table[raw]
    inside = values != 0
    first, last = inside.copy(), inside.copy()
    first[1:] &= ~inside[:-1]
    last[:-1] &= ~inside[1:]
    breaks = breaks[(breaks > 0) & (breaks < len(raw))]
    first[breaks] = inside[breaks]
    last[breaks - 1] = inside[breaks - 1]
    begin, end = np.flatnonzero(first), np.flatnonzero(last)
    sums = np.cumsum(values * up[: len(raw)], dtype=np.uint64)
    before = np.where(begin > 0, sums[begin - 1], np.uint64(0))
    if stems:
        end = np.stack([np.minimum(end, begin + n - 1) for n in stems], axis=1).ravel()
        begin, before = np.repeat(begin, len(stems)), np.repeat(before, len(stems))
    hashes = mix((sums[end] - before) * down[begin])
    if safe and len(begin):
        hashes = mix(hashes ^ mix(_residues(values, begin, end) + np.uint64(1)))
    return hashes, begin


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of a string column and the offset of each row; a null counts as empty."""
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    texts = texts.cast(pa.large_string()).fill_null("")
    _, offsets, data = texts.buffers()
    rows = np.frombuffer(offsets, np.int64)[texts.offset: texts.offset + len(texts) + 1]
    if len(rows) == 0:
        rows = np.zeros(1, np.int64)
    return np.frombuffer(data or b"", np.uint8), rows


def parts(texts: pa.Array, most: int = 4 * _SLICE) -> Iterator[slice]:
    """Cut a string column into runs of rows of up to ``most`` bytes of text; a longer text is a run of its own."""
    rows = text_bytes(texts)[1]
    at = 0
    while at < len(rows) - 1:
        to = max(int(np.searchsorted(rows, rows[at] + most, "right")) - 1, at + 1)
        # Many short or empty texts have results to hold too.
        to = min(to, at + _MOST_ROWS)
        yield slice(at, to)
        at = to


def word_hashes(texts: pa.Array, table: np.ndarray = SPACED_WORDS,
                stems: tuple[int, ...] = (), safe: bool = False) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words of all rows in order, and the offset of each row's first one.

    With ``stems``, each word gives one hash per number n in it instead: that of its first n bytes.
    """
    data, rows = text_bytes(texts)
    parts, places = [], []
    at, stop = int(rows[0]), int(rows[-1])
    while at < stop:
        to = min(at + _SLICE, stop)
        if to < stop:
            row_end = rows[np.searchsorted(rows, to, "right") - 1]
            gaps = np.flatnonzero(table[data[at:to]] == 0)
            if row_end > at:
                to = int(row_end)
            elif len(gaps) and gaps[-1] > 0:
                to = at + int(gaps[-1])
            else:
                # One word fills the slice: take all of it.
                row_end = int(rows[np.searchsorted(rows, at, "right")])
                while to < row_end and table[data[to]] != 0:
                    to += 1
        lo, hi = np.searchsorted(rows, [at, to])
        hashes, begin = _slice_hashes(data[at:to], rows[lo:hi] - at, table, stems, safe)
        parts.append(hashes)
        places.append(begin + at)
        at = to
    if not parts:
        return np.empty(0, np.uint64), np.zeros(len(rows), np.int64)
    return np.concatenate(parts), np.searchsorted(np.concatenate(places), rows)


def shingle_hashes(words: np.ndarray, size: int) -> np.ndarray:
    """Sorted distinct hashes of the runs of ``size`` words; a shorter text is one run."""
    if len(words) == 0:
        return words
    size = min(size, len(words))
    runs = np.zeros(len(words) - size + 1, np.uint64)
    for i in range(size):
        runs = (runs + words[i: len(words) - size + 1 + i]) * np.uint64(_BASE)
    return np.unique(mix(runs + np.uint64(size)))
