"""Words and hashes of whole columns of text as NumPy arrays, for use inside Arrow UDFs."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

SLICE_BYTES = 1 << 20

_FACTOR = 0x9E3779B97F4A7C15 | 1
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32


def byte_class(*ranges: tuple[int, int]) -> np.ndarray:
    """True for each byte value outside the given inclusive ranges."""
    table = np.ones(256, dtype=bool)
    for low, high in ranges:
        table[low:high + 1] = False
    return table


#: Letters, digits and everything beyond ASCII.
ALPHANUMERIC = byte_class((0x00, 0x2F), (0x3A, 0x60), (0x7B, 0x7F))
#: Everything but ASCII white space.
UNSPACED = byte_class((0x20, 0x20), (0x09, 0x0D))


def slices(texts: pa.Array, limit: int = SLICE_BYTES) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """The UTF-8 bytes of runs of rows and each row's bounds in them, a null counting as empty.

    A run holds ``limit`` bytes at most, or one row that is longer: memory does
    not grow with the batch, and no text is cut.
    """
    column = texts.fill_null(b"" if pa.types.is_binary(texts.type) else "").cast(pa.large_binary())
    _, offsets, data = column.buffers()
    bounds = np.frombuffer(offsets, dtype=np.int64)[column.offset:column.offset + len(column) + 1]
    raw = np.frombuffer(data, dtype=np.uint8) if data is not None else np.empty(0, np.uint8)
    first = 0
    while first < len(column):
        last = max(first + 1, int(np.searchsorted(bounds, bounds[first] + limit, side="right")) - 1)
        last = min(last, len(column))
        yield raw[bounds[first]:bounds[last]], bounds[first:last + 1] - bounds[first]
        first = last


def lower(data: np.ndarray) -> np.ndarray:
    """The bytes with A-Z in lower case."""
    return _LOWER[data]


def words(data: np.ndarray, bounds: np.ndarray, kind: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start and end of each longest run of bytes of a kind, and each row's bounds among these words."""
    inside = kind[data]
    cuts = np.zeros(len(data) + 1, dtype=bool)
    cuts[bounds] = True
    begins, ends = inside.copy(), inside.copy()
    begins[1:] &= ~inside[:-1] | cuts[1:-1]
    ends[:-1] &= ~inside[1:] | cuts[1:-1]
    starts = np.flatnonzero(begins)
    return starts, np.flatnonzero(ends) + 1, np.searchsorted(starts, bounds)


class Powers:
    """Powers of a factor modulo a prime and of its inverse, grown when a longer text comes."""

    def __init__(self, prime: int) -> None:
        self.prime = np.uint64(prime)
        self.up = self.down = np.empty(0, np.uint32)

    def upto(self, n: int) -> tuple[np.ndarray, np.ndarray]:
        if len(self.up) < n:
            size, prime = max(n, SLICE_BYTES + 1), int(self.prime)
            self.up, self.down = (self._table(f, size) for f in (_FACTOR % prime, pow(_FACTOR, -1, prime)))
        return self.up, self.down

    def _table(self, factor: int, size: int) -> np.ndarray:
        table = np.ones(size, dtype=np.uint32)
        known = 1
        while known < size:
            more = min(known, size - known)
            step = np.uint64(pow(factor, known, int(self.prime)))
            table[known:known + more] = table[:more] * step % self.prime
            known += more
        return table


# Together they leave 62 bits. Modulo a power of two, different texts with equal hashes would be easy to write.
_FIELDS = Powers((1 << 31) - 1), Powers((1 << 31) - 19)


def mixed(values: np.ndarray) -> np.ndarray:
    """Spread the differences of 64-bit values over all their bits."""
    values = (values ^ (values >> np.uint64(33))) * np.uint64(0xFF51AFD7ED558CCD)
    values = (values ^ (values >> np.uint64(33))) * np.uint64(0xC4CEB9FE1A85EC53)
    return values ^ (values >> np.uint64(33))


def prefix_hashes(data: np.ndarray) -> np.ndarray:
    """Running polynomial sums modulo two primes, from which ``span_hashes`` takes the hash of any span."""
    sums = np.zeros((len(_FIELDS), len(data) + 1), dtype=np.uint64)
    # Sums of bytes times powers stay below 2^63 up to this length.
    small = data.dtype == np.uint8 and len(data) < 1 << 23
    for field, total in zip(_FIELDS, sums):
        up, _ = field.upto(len(data) + 1)
        terms = (data.astype(np.uint64) if small else data % field.prime) + np.uint64(1)
        terms *= up[:len(data)]
        np.cumsum(terms if small else terms % field.prime, out=total[1:])
    return sums


def span_hashes(sums: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """64-bit hashes of the values from each start to its end; equal values have equal hashes anywhere."""
    found = np.zeros(len(starts), dtype=np.uint64)
    for field, total in zip(_FIELDS, sums):
        _, down = field.upto(sums.shape[1])
        found = (found << np.uint64(31)) + (total[ends] - total[starts]) % field.prime * down[starts] % field.prime
    return mixed(found)


def ragged(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Positions of many runs, one after the other."""
    ends = np.cumsum(lengths)
    return np.repeat(starts - (ends - lengths), lengths) + np.arange(ends[-1] if len(ends) else 0)
