"""Word sequences of a text as byte ranges, and hashes of many ranges at once.

A text is reduced to its words joined by single spaces.  Every run of words is
then one slice of that buffer, so runs can be hashed with array arithmetic
instead of building a string for each.
"""

from __future__ import annotations

import hashlib

import numpy as np

#: Bytes that belong to words when text is cut at everything but letters and digits:
#: 0-9, a-z and all bytes of non-ASCII characters; A-Z count as a-z, the rest as blanks.
LETTERS_AND_DIGITS = bytes(
    b + 32 if 65 <= b <= 90 else b if 48 <= b <= 57 or 97 <= b <= 122 or b >= 128 else 32 for b in range(256)
)

#: Ranges are hashed in pieces of this many bytes, which bounds the memory for long texts.
PIECE = 1 << 20

_BASE = 0x9E3779B97F4A7C15
_MASK = (1 << 64) - 1


def _powers(base: int) -> np.ndarray:
    steps = np.full(PIECE + 1, base, dtype=np.uint64)
    steps[0] = 1
    return np.multiply.accumulate(steps)


_tables: list[np.ndarray] = []


def _power_tables() -> list[np.ndarray]:
    if not _tables:
        _tables.extend([_powers(_BASE), _powers(pow(_BASE, -1, 1 << 64))])
    return _tables


def words_split_at_blanks(text: bytes) -> bytes:
    """Words between ASCII white space, A-Z in lower case, joined by single spaces."""
    return b" ".join(text.lower().split())


def words_of_letters_and_digits(text: bytes) -> bytes:
    """Runs of letters and digits, A-Z in lower case, joined by single spaces."""
    return b" ".join(text.translate(LETTERS_AND_DIGITS).split())


def word_ranges(words: bytes) -> tuple[np.ndarray, np.ndarray]:
    """Start and end offsets of the words in a joined buffer."""
    if not words:
        return np.empty(0, np.int64), np.empty(0, np.int64)
    gaps = np.flatnonzero(np.frombuffer(words, np.uint8) == 32)
    return np.concatenate(([0], gaps + 1)), np.concatenate((gaps, [len(words)]))


def runs(starts: np.ndarray, ends: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Offsets of all runs of ``length`` words; a shorter, non-empty text is one run."""
    if len(starts) == 0:
        return starts, ends
    length = min(length, len(starts))
    return starts[: len(starts) - length + 1], ends[length - 1 :]


def mix(values: np.ndarray) -> np.ndarray:
    """Spread the entropy of 64-bit values over all their bits."""
    values = values ^ (values >> np.uint64(33))
    values = values * np.uint64(0xFF51AFD7ED558CCD)
    values = values ^ (values >> np.uint64(33))
    values = values * np.uint64(0xC4CEB9FE1A85EC53)
    return values ^ (values >> np.uint64(33))


def hash_ranges(buffer: bytes, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each slice of ``buffer``; equal slices have equal hashes.

    ``starts`` must ascend.  A slice longer than ``PIECE`` is hashed by itself.
    """
    out = np.empty(len(starts), np.uint64)
    up, down = _power_tables()
    first = 0
    while first < len(starts):
        origin = int(starts[first])
        last = int(np.searchsorted(ends, origin + PIECE, side="right"))
        if last <= first:
            digest = hashlib.blake2b(buffer[origin : int(ends[first])], digest_size=8).digest()
            out[first] = int.from_bytes(digest, "little")
            first += 1
            continue
        part = np.frombuffer(buffer, np.uint8, int(ends[last - 1]) - origin, origin)
        sums = np.zeros(len(part) + 1, np.uint64)
        np.cumsum((part.astype(np.uint64) + np.uint64(1)) * up[: len(part)], out=sums[1:])
        lo, hi = starts[first:last] - origin, ends[first:last] - origin
        out[first:last] = mix((sums[hi] - sums[lo]) * down[lo])
        first = last
    return out
