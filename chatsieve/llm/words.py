"""Words of many texts as 64-bit hashes, computed on whole arrays of bytes.

A word is a run of bytes other than space and the ASCII controls from tab to
carriage return. Without punctuation, signs end a word too, and each character of a
script that puts no spaces between words is a word. ``A``-``Z`` count as lower case;
no other character is changed.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np

SEPARATORS = [0x20, *range(0x09, 0x0E)]
BASE = 0x9E3779B97F4A7C15  # odd, so that its powers can be inverted modulo 2**64
_INVERSE = pow(BASE, -1, 1 << 64)
_is_word = np.ones(256, bool)
_is_word[SEPARATORS] = False
_is_letter = np.array([b >= 128 or chr(b).isalnum() for b in range(256)])

# First and last characters of blocks: scripts without spaces between words (Thai to
# Tibetan, Burmese, Khmer, kana, Han), and spaces and signs beyond ASCII.
UNSPACED = [(0x0E00, 0x0FFF), (0x1000, 0x109F), (0x1780, 0x17FF), (0x3005, 0x3007), (0x3041, 0x30FA), (0x30FC, 0x312F)]
UNSPACED += [(0x31A0, 0x31FF), (0x3400, 0x4DBF), (0x4E00, 0x9FFF), (0xF900, 0xFAFF), (0xFF66, 0xFF9F), (0x20000, 0x3FFFF)]
SIGNS = [(0x80, 0xA9), (0xAB, 0xB4), (0xB6, 0xB9), (0xBB, 0xBF), (0x2000, 0x200B), (0x2010, 0x205F), (0x3000, 0x3004), (0x3008, 0x3020)]
SIGNS += [(0x3030, 0x3030), (0x30FB, 0x30FB), (0xFF01, 0xFF0F), (0xFF1A, 0xFF20), (0xFF3B, 0xFF40), (0xFF5B, 0xFF65)]


def mixed(values: np.ndarray, salt: int = 0) -> np.ndarray:
    """Scrambles unsigned 64-bit values so that every input bit reaches every output bit."""
    x = values ^ np.uint64(salt * 0xD6E8FEB86659FD93 % (1 << 64))
    x = (x ^ (x >> np.uint64(33))) * np.uint64(0xFF51AFD7ED558CCD)
    x = (x ^ (x >> np.uint64(33))) * np.uint64(0xC4CEB9FE1A85EC53)
    return x ^ (x >> np.uint64(33))


_byte_values = mixed(np.arange(1, 257, dtype=np.uint64))
_powers = [np.ones(1, np.uint64), np.ones(1, np.uint64)]


def _powers_up_to(n: int) -> list[np.ndarray]:
    """The first ``n`` powers of the base and of its inverse, modulo 2**64."""
    if len(_powers[0]) < n:
        for i, base in enumerate((BASE, _INVERSE)):
            steps = np.full(n, base, np.uint64)
            steps[0] = 1
            _powers[i] = np.cumprod(steps)
    return _powers


def _within(points: np.ndarray, blocks: list[tuple[int, int]]) -> np.ndarray:
    """True for the characters that are in one of the ``blocks``, which are in order."""
    block = np.searchsorted([first for first, _ in blocks], points, "right") - 1
    return (block >= 0) & (points <= np.array([last for _, last in blocks])[block])


def _cut_characters(raw: np.ndarray, inside: np.ndarray) -> np.ndarray:
    """Takes signs beyond ASCII out of ``inside``; returns where a word ends and the next begins without a gap."""
    at = np.flatnonzero((raw == 0xC2) | (raw >= 0xE0))
    lead = raw[at]
    size = np.where(lead >= 0xF0, 4, np.where(lead >= 0xE0, 3, 2))
    points = lead.astype(np.int64) & (0x7F >> size)
    for i in range(1, 4):
        more = size > i
        points[more] = points[more] << 6 | raw[at[more] + i] & 0x3F
    sign, alone = _within(points, SIGNS), _within(points, UNSPACED)
    for i in range(3):
        inside[at[sign & (size > i)] + i] = False
    cuts = np.concatenate((at[alone], at[alone] + size[alone]))
    cuts = np.unique(cuts)
    return cuts[inside[cuts] & inside[cuts - 1] & (cuts > 0)]


def word_hashes(texts: Sequence[str | None]) -> tuple[np.ndarray, np.ndarray]:
    """``(hashes, offsets)``: the words of all texts in order; those of text i are ``hashes[offsets[i]:offsets[i + 1]]``."""
    hashes, _, _, offsets = word_positions(texts)
    return hashes, offsets


def word_positions(texts: Sequence[str | None], punctuation: bool = True) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """``(hashes, starts, ends, offsets)``; starts and ends count bytes from the start of each word's own text."""
    encoded = [(t or "").encode() for t in texts]
    raw = np.frombuffer(b"\n".join([*encoded, b""]).lower(), np.uint8)
    begin = np.concatenate(([0], np.cumsum([len(t) + 1 for t in encoded]))).astype(np.int64)
    letters = (_is_word if punctuation else _is_letter)[raw]
    cuts = np.zeros(0, np.int64) if punctuation else _cut_characters(raw, letters)
    inside = np.concatenate(([False], letters))
    edges = np.flatnonzero(inside[1:] != inside[:-1])
    if len(cuts):
        edges = np.sort(np.concatenate((edges, cuts, cuts)))
    starts, ends = edges[::2], edges[1::2]
    up, down = _powers_up_to(len(raw) + 1)
    sums = np.zeros(len(raw) + 1, np.uint64)
    np.cumsum(_byte_values[raw] * up[: len(raw)], out=sums[1:])
    hashes = mixed((sums[ends] - sums[starts]) * down[starts])
    offsets = np.searchsorted(starts, begin)
    own = np.repeat(begin[:-1], np.diff(offsets))
    return hashes, starts - own, ends - own, offsets


def run_keys(hashes: np.ndarray, size: int) -> np.ndarray:
    """A key of every run of ``size`` words; none if there are fewer words."""
    up, down = _powers_up_to(len(hashes) + 1)
    sums = np.zeros(len(hashes) + 1, np.uint64)
    np.cumsum(hashes * up[: len(hashes)], out=sums[1:])
    return (sums[size:] - sums[:-size]) * down[: max(0, len(hashes) + 1 - size)]


def shingles(hashes: np.ndarray, size: int) -> np.ndarray:
    """Hashes of every run of ``size`` words (their order counts); with fewer words, of the whole sequence, if any."""
    if not len(hashes):
        return hashes
    size = min(size, len(hashes))
    total = np.full(len(hashes) - size + 1, size, np.uint64)
    for i in range(size):
        total = mixed(total + hashes[i : len(hashes) - size + 1 + i], i + 1)
    return total
