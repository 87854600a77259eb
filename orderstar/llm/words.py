"""Words of whole texts as arrays, for use inside Python workers.

A word is a run of bytes other than space, tab, line feed, vertical tab, form
feed and carriage return. Hashes depend only on the bytes of a word.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

#: Texts are tokenised together up to this many bytes, which bounds a worker's memory.
GROUP_BYTES = 1 << 20

_GENERATOR = np.random.Generator(np.random.PCG64(20240611))
BYTE_CODES = _GENERATOR.integers(0, 2**64, 256, dtype=np.uint64)
BASE = np.uint64(0x9E3779B97F4A7C15)
#: BASE times INVERSE is 1, modulo 2**64.
INVERSE = np.uint64(pow(int(BASE), -1, 1 << 64))
IS_SPACE = np.isin(np.arange(256), (9, 10, 11, 12, 13, 32))
#: Everything but letters and digits; all bytes of non-ASCII characters count as letters.
IS_MARK = ~np.isin(np.arange(256), [*range(48, 58), *range(65, 91), *range(97, 123), *range(128, 256)])
LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32


def mix(values: np.ndarray) -> np.ndarray:
    """Spreads 64-bit values so that related inputs give unrelated outputs."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def powers(base: np.uint64, n: int) -> np.ndarray:
    """``base`` to the powers 0..n-1, modulo 2**64."""
    factors = np.full(max(n, 1), base, dtype=np.uint64)
    factors[0] = 1
    return np.multiply.accumulate(factors)[:n]


@dataclass
class Words:
    """The words of consecutive rows of a column.

    ``rows`` is the slice of rows; the words of its i-th row are
    ``offsets[i]`` to ``offsets[i + 1]``. ``starts`` and ``ends`` index ``data``.
    """

    rows: slice
    data: np.ndarray
    text_offsets: np.ndarray
    offsets: np.ndarray
    starts: np.ndarray
    ends: np.ndarray

    def hashes(self, lower: bool = False) -> np.ndarray:
        """One 64-bit hash per word; ``lower`` first lower-cases A-Z."""
        result = np.empty(len(self.starts), np.uint64)
        codes = BYTE_CODES[LOWER] if lower else BYTE_CODES
        begin = 0
        # A long text is hashed in pieces, since each letter takes several numbers on the way.
        while begin < len(result):
            first = self.starts[begin]
            end = max(begin + 1, int(np.searchsorted(self.ends, first + GROUP_BYTES, side="right")))
            starts, ends = self.starts[begin:end] - first, self.ends[begin:end] - first
            letters = codes[self.data[first : first + ends[-1]]]
            letters *= powers(BASE, len(letters))
            # What a word adds to the running sum, with the power of its place taken out again.
            total = np.cumsum(letters)
            sums = total[ends - 1] - total[starts] + letters[starts]
            result[begin:end] = mix(sums * powers(INVERSE, len(letters))[starts] + (ends - starts).astype(np.uint64))
            begin = end
        return result


def column_words(texts: pa.Array, between: np.ndarray = IS_SPACE) -> Iterator[Words]:
    """The words of a string column, in groups of rows; NULL counts as an empty text.

    ``between`` tells for each byte value whether it separates words.
    """
    texts = texts.cast(pa.large_string())
    if texts.null_count:
        texts = texts.fill_null("")
    n = len(texts)
    if not n:
        return
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + n + 1]
    whole = np.frombuffer(texts.buffers()[2] or b"", np.uint8)
    begin = 0
    while begin < n:
        end = max(begin + 1, int(np.searchsorted(offsets, offsets[begin] + GROUP_BYTES, side="right")) - 1)
        edges = offsets[begin : end + 1] - offsets[begin]
        data = whole[offsets[begin] : offsets[end]]
        yield _split(slice(begin, end), data, edges, between)
        begin = end


def _split(rows: slice, data: np.ndarray, edges: np.ndarray, between: np.ndarray) -> Words:
    filled = ~between[data]
    opens = filled.copy()
    opens[1:] &= ~filled[:-1]
    closes = filled.copy()
    closes[:-1] &= ~filled[1:]
    inner = edges[(edges > 0) & (edges < len(data))]
    opens[inner] = filled[inner]
    closes[inner - 1] = filled[inner - 1]
    starts = np.flatnonzero(opens)
    return Words(rows, data, edges, np.searchsorted(starts, edges), starts, np.flatnonzero(closes) + 1)


def window_hashes(values: np.ndarray, size: int, base: np.uint64 = BASE) -> np.ndarray:
    """A 64-bit hash of each run of ``size`` consecutive values."""
    n = len(values) - size + 1
    if n <= 0:
        return np.empty(0, np.uint64)
    total = np.zeros(n, np.uint64)
    # Horner's rule by doubling: windows of 2k values join two windows of k values.
    block, span, place = values.astype(np.uint64), 1, 0
    factor = np.uint64(base)
    with np.errstate(over="ignore"):
        while span <= size:
            if size & span:
                total = total * factor + block[place : place + n]
                place += span
            if span * 2 <= size:
                block = block[: len(block) - span] * factor + block[span:]
                factor = factor * factor
            span *= 2
    return mix(total)
