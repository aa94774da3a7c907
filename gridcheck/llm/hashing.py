"""Vectorised word hashing over whole Arrow batches of texts.

A word is a run of bytes other than space, tab and the line-break controls
0x0A-0x0D; A-Z count as a-z. All functions work on one flat byte buffer per
batch, so no Python object is made per word.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa

_U = np.uint64
_STEP = 200_000  # words hashed at a time, which bounds the working memory


def mix(x: np.ndarray) -> np.ndarray:
    """A fixed one-to-one scrambling of 64-bit integers (the splitmix64 finaliser)."""
    x = x.astype(_U, copy=True)
    x ^= x >> _U(30)
    x *= _U(0xBF58476D1CE4E5B9)
    x ^= x >> _U(27)
    x *= _U(0x94D049BB133111EB)
    x ^= x >> _U(31)
    return x


def unmix(x: np.ndarray) -> np.ndarray:
    """The inverse of :func:`mix`."""
    x = x.astype(_U, copy=True)
    x ^= (x >> _U(31)) ^ (x >> _U(62))
    x *= _U(pow(0x94D049BB133111EB, -1, 2**64))
    x ^= (x >> _U(27)) ^ (x >> _U(54))
    x *= _U(pow(0xBF58476D1CE4E5B9, -1, 2**64))
    x ^= (x >> _U(30)) ^ (x >> _U(60))
    return x


IS_SPACE = np.zeros(256, bool)
IS_SPACE[[9, 10, 11, 12, 13, 32]] = True
LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32
_BYTE = mix(np.arange(1, 257, dtype=_U))
_LINE = np.where(np.arange(256) == 10, _U(0), _BYTE)
_EXACT = np.where(IS_SPACE, _U(0), _BYTE)
_FOLDED = np.where(IS_SPACE, _U(0), _BYTE[LOWER])
_PLACE = mix(np.arange(1000, 1000 + 4096, dtype=_U)) | _U(1)
_WINDOW = mix(np.arange(9000, 9064, dtype=_U)) | _U(1)


class Words(NamedTuple):
    """Words of a batch: 64-bit hashes, byte starts, and each document's first word."""

    hashes: np.ndarray
    starts: np.ndarray
    first: np.ndarray  # one entry per document and one for the end


def flat(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All bytes of a string array and each text's offsets; a null counts as empty."""
    texts = texts.cast(pa.large_string()).fill_null("")
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = texts.buffers()[2]
    data = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    return data[offsets[0] : offsets[-1]], offsets - offsets[0]


def _spans(data: np.ndarray, starts: np.ndarray, table: np.ndarray) -> np.ndarray:
    """Hashes the bytes from each start to the next; bytes with a zero in ``table`` don't count."""
    out = np.empty(len(starts), _U)
    for at in range(0, len(starts), _STEP):
        own = starts[at : at + _STEP]
        end = starts[at + _STEP] if at + _STEP < len(starts) else len(data)
        lengths = np.diff(own, append=end)
        place = np.arange(own[0], end) - np.repeat(own, lengths)
        weight = _PLACE[place & 4095]
        if lengths.max() > 4096:
            weight = weight * ((place >> 12).astype(_U) * _U(0x9E3779B97F4A7C16) + _U(1))
        out[at : at + _STEP] = np.add.reduceat(table[data[own[0] : end]] * weight, own - own[0])
    return mix(out)


def words(data: np.ndarray, offsets: np.ndarray, fold: bool = True) -> Words:
    """Finds and hashes the words of every text; a text's end also ends a word.

    With ``fold`` off, A-Z and a-z differ.
    """
    inside = ~IS_SPACE[data]
    begins = inside.copy()
    begins[1:] &= ~inside[:-1]
    heads = offsets[:-1][offsets[:-1] < offsets[1:]]
    begins[heads] = inside[heads]
    starts = np.flatnonzero(begins)
    return Words(_spans(data, starts, _FOLDED if fold else _EXACT), starts, np.searchsorted(starts, offsets))


def lines(data: np.ndarray, offsets: np.ndarray) -> Words:
    """Finds the lines of every text that aren't empty and hashes their exact bytes."""
    breaks = np.flatnonzero(data == 10)
    starts = np.union1d(offsets[:-1], breaks + 1)
    starts = starts[starts < len(data)]
    starts = starts[data[starts] != 10]
    return Words(_spans(data, starts, _LINE), starts, np.searchsorted(starts, offsets))


def windows(hashes: np.ndarray, size: int) -> np.ndarray:
    """Hashes of all runs of ``size`` consecutive words; the whole run if there are fewer words."""
    if not len(hashes):
        return hashes
    size = min(size, len(hashes))
    total = np.full(len(hashes) - size + 1, size, _U)
    for k in range(size):
        total += hashes[k : len(hashes) - size + 1 + k] * _WINDOW[k]
    return mix(total)
