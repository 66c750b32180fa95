"""Words of a text as bytes, and 64-bit hashes of word windows computed with numpy.

Two word rules are used. *Folded* words are runs of ASCII digits, ASCII letters
(lower-cased) and non-ASCII characters. *Plain* words are whatever stands between ASCII
white space. Both delimiters are ASCII, so splitting the UTF-8 bytes is exact.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np

SPACE = 0x20
_FOLDED = bytes(
    b + 32 if 0x41 <= b <= 0x5A else b if 0x30 <= b <= 0x39 or 0x61 <= b <= 0x7A or b >= 0x80 else SPACE
    for b in range(256)
)
_PLAIN = bytes(SPACE if 0x09 <= b <= 0x0D else b for b in range(256))

#: Odd multipliers of the two polynomial hashes: over a word's bytes and over a window's words.
_BYTE_BASE = 0x9E3779B97F4A7C15
_WORD_BASE = 0xD1342543DE82EF95
_BYTE_INVERSE = pow(_BYTE_BASE, -1, 1 << 64)
_BYTE_VALUES = np.random.default_rng(7).integers(1, 1 << 63, 256, dtype=np.uint64)
_BYTE_VALUES[SPACE] = 0
#: Bytes hashed at a time; bounds the temporary arrays (8 bytes each) for texts of any length.
_SEGMENT = 1 << 20


def folded(text: str | None) -> bytes:
    """The text as lower-cased words with spaces in place of every other ASCII character."""
    return b"" if text is None else text.encode("utf-8", "replace").translate(_FOLDED)


def plain(text: str | None) -> bytes:
    """The text with each ASCII white-space character replaced by a space."""
    return b"" if text is None else text.encode("utf-8", "replace").translate(_PLAIN)


def _mixed(x: np.ndarray) -> np.ndarray:
    """Spread each value's entropy over all 64 bits."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


class _Powers:
    """Powers of the byte multiplier and of its inverse, grown to the longest segment seen."""

    up = down = np.ones(1, np.uint64)

    @classmethod
    def of(cls, n: int) -> tuple[np.ndarray, np.ndarray]:
        if len(cls.up) < n:
            size = max(n, _SEGMENT + 4096)
            cls.up, cls.down = (
                np.cumprod(np.r_[np.uint64(1), np.full(size - 1, base, np.uint64)], dtype=np.uint64)
                for base in (_BYTE_BASE, _BYTE_INVERSE)
            )
        return cls.up, cls.down


def _segments(data: bytes) -> Iterator[tuple[int, int]]:
    """Spans of about a megabyte that end at a space, so that no word is cut."""
    at = 0
    while at < len(data):
        end = at + _SEGMENT
        if end < len(data):
            end = data.find(b" ", end)
            end = len(data) if end < 0 else end
        else:
            end = len(data)
        yield at, end
        at = end


def word_hashes(data: bytes) -> tuple[np.ndarray, np.ndarray]:
    """Hash and start offset of every word of ``data``, whose words are parted by spaces."""
    hashes, starts = [np.zeros(0, np.uint64)], [np.zeros(0, np.int64)]
    for at, end in _segments(data):
        part = np.frombuffer(data, np.uint8, end - at, at)
        inside = np.zeros(len(part) + 2, np.int8)
        inside[1:-1] = part != SPACE
        edge = np.diff(inside)
        first, last = np.flatnonzero(edge == 1), np.flatnonzero(edge == -1) - 1
        up, down = _Powers.of(len(part))
        value = _BYTE_VALUES[part] * up[: len(part)]
        total = np.cumsum(value, dtype=np.uint64)
        hashes.append(_mixed((total[last] - total[first] + value[first]) * down[first]))
        starts.append(first + at)
    return np.concatenate(hashes), np.concatenate(starts)


def window_hashes(words: np.ndarray, width: int, base: int = _WORD_BASE) -> np.ndarray:
    """Hash of each run of ``width`` consecutive words; empty when there are fewer words.

    Another odd ``base`` gives hashes that collide independently.
    """
    n = len(words) - width + 1
    if n <= 0:
        return np.zeros(0, np.uint64)
    out = words[:n].copy()
    for i in range(1, width):
        out *= np.uint64(base)
        out += words[i : n + i]
    return _mixed(out)


def covered(starts: np.ndarray, width: int | np.ndarray, n: int) -> np.ndarray:
    """Which of ``n`` positions lie in a run of ``width`` that begins at one of ``starts``."""
    depth = np.zeros(n + 1, np.int64)
    np.add.at(depth, starts, 1)
    np.add.at(depth, starts + width, -1)
    return np.cumsum(depth[:-1]) > 0


class WordBatch:
    """The word hashes of many texts in one array, with each text's share of it.

    ``first[i]`` is the position of text i's first word; ``first[i + 1]`` ends it. ``at``
    holds where each word starts in ``data``, and ``begin`` where each text does.
    """

    def __init__(self, texts: list[bytes]):
        self.data = b" ".join(texts)
        ends = np.cumsum([len(t) + 1 for t in texts]) if texts else np.zeros(0, np.int64)
        self.begin = np.r_[0, ends]
        self.words, self.at = word_hashes(self.data)
        self.first = np.r_[0, np.searchsorted(self.at, ends)].astype(np.int64)

    def windows(self, width: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """(hash, text index, start word within the batch) of every window inside one text."""
        hashes = window_hashes(self.words, width)
        owner = np.repeat(np.arange(len(self.first) - 1), np.diff(self.first))
        inside = owner[: len(hashes)] == owner[width - 1 :] if len(hashes) else np.zeros(0, bool)
        at = np.flatnonzero(inside)
        return hashes[at], owner[at], at


def batches(texts, limit: int = 1 << 22) -> Iterator[tuple[int, int]]:
    """Index ranges of ``texts`` holding about ``limit`` characters each, one text at least."""
    at = size = 0
    for i, text in enumerate(texts):
        n = len(text) if text is not None else 0
        if size and size + n > limit:
            yield at, i
            at, size = i, 0
        size += n
    if at < len(texts):
        yield at, len(texts)
