"""Vectorised 64-bit hashes of the words of many texts.

Words are the stretches between separator bytes of the UTF-8 text, with A-Z
folded to lower case.  A word's hash depends on its bytes alone, so equal words
have equal hashes in every task and run.
"""

from __future__ import annotations

from hashlib import blake2b

import numpy as np

WHITESPACE = b"\t\n\x0b\x0c\r "
PUNCTUATED = WHITESPACE + b"!\"#$%&'()*+,-./:;<=>?@[\\]^_`{|}~"

_BLOCK = 1 << 15
_LONG = 4096

_seeded = np.random.Generator(np.random.PCG64(20_240_601))
_BYTE = _seeded.integers(0, 1 << 63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_PLACE = _seeded.integers(0, 1 << 63, _LONG, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_FOLD = np.arange(256)
_FOLD[ord("A") : ord("Z") + 1] += 32
_BYTE = _BYTE[_FOLD]


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over the whole 64-bit value."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _long_word(word: bytes) -> int:
    return int.from_bytes(blake2b(word.lower(), digest_size=8).digest(), "little")


def _block_words(block: bytes, is_separator: np.ndarray, prefix: int) -> tuple[np.ndarray, np.ndarray]:
    """Start offsets and hashes of the words of ``block``."""
    data = np.frombuffer(block, np.uint8)
    edges = np.flatnonzero(np.diff(~is_separator[data], prepend=False, append=False))
    starts, ends = edges[::2], edges[1::2]
    if not len(starts):
        return starts, np.zeros(0, np.uint64)
    length = ends - starts
    if prefix:
        length = np.minimum(length, prefix)
    first = np.cumsum(length) - length
    place = np.arange(first[-1] + length[-1]) - np.repeat(first, length)
    at = np.repeat(starts, length) + place
    hashes = mix(np.add.reduceat(_BYTE[data[at]] * _PLACE[place % _LONG], first) + length.astype(np.uint64))
    for i in np.flatnonzero(length > _LONG):
        hashes[i] = _long_word(block[starts[i] : ends[i]])
    return starts, hashes


def hash_words(
    texts: list[str | None], separators: bytes = WHITESPACE, prefix: int = 0
) -> tuple[np.ndarray, np.ndarray]:
    """Word hashes of all texts in order, and the offsets where each text's words begin.

    The words of text ``i`` are ``hashes[offsets[i]:offsets[i + 1]]``; null counts
    as an empty text.  With ``prefix`` set, only that many first bytes of a word
    count (``prefix`` up to 4096).  Memory stays a small multiple of the text.
    """
    is_separator = np.zeros(256, bool)
    is_separator[list(separators)] = True
    cut = bytes(np.where(is_separator, 32, 65).astype(np.uint8))
    data = b"\n".join((t or "").encode("utf-8", "surrogatepass") for t in texts)
    starts, hashes, at = [], [], 0
    while at < len(data):
        end = at + _BLOCK
        if end < len(data):
            # A word must not be cut: end the block after its last separator, or
            # else take the whole word that fills it.
            marks = data[at:end].translate(cut)
            back = marks.rfind(b" ")
            if back >= 0:
                end = at + back + 1
            else:
                while end < len(data) and not is_separator[data[end]]:
                    end += 1
                starts.append(np.array([at]))
                word = data[at:end] if not prefix else data[at : at + prefix]
                hashes.append(
                    np.array([_long_word(word)], np.uint64) if not prefix else _block_words(word, is_separator, prefix)[1]
                )
                at = end
                continue
        s, h = _block_words(data[at:end], is_separator, prefix)
        starts.append(s + at)
        hashes.append(h)
        at = end
    lengths = np.array([len((t or "").encode("utf-8", "surrogatepass")) + 1 for t in texts], np.int64)
    bounds = np.concatenate([[0], np.cumsum(lengths)])
    words = np.concatenate(starts) if starts else np.zeros(0, np.int64)
    found = np.concatenate(hashes) if hashes else np.zeros(0, np.uint64)
    return found, np.searchsorted(words, bounds)


_LINE_BYTES = bytes(32 if b in WHITESPACE else _FOLD[b] for b in range(256))
_KEPT = np.array([(1 << 8 * n) - 1 for n in range(9)], np.uint64)


def hash_line_words(texts: list[str | None]) -> tuple[np.ndarray, np.ndarray]:
    """Word hashes of all lines of all texts in order, and the offsets where each line's words begin.

    Every text has one line more than line feeds.  Words are read eight bytes at a
    time, which is much faster than ``hash_words``; the hashes are other ones.
    """
    data = "\n".join([t or "" for t in texts]).encode("utf-8", "surrogatepass")
    folded = data.translate(_LINE_BYTES) + bytes(8)
    inside = np.frombuffer(folded, np.uint8, len(data)) != 32
    edges = np.flatnonzero(np.diff(inside, prepend=False, append=False))
    starts, length = edges[::2], edges[1::2] - edges[::2]
    # The eight bytes from every place on.
    window = np.ndarray(len(data) + 1, "<u8", folded, strides=(1,))
    hashes = mix((window[starts] & _KEPT[np.minimum(length, 8)]) + mix(length.astype(np.uint64)))
    left, at = np.flatnonzero(length > 8), 8
    while len(left):
        if at == _LONG:
            for i in left:
                hashes[i] = _long_word(folded[starts[i] : starts[i] + length[i]])
            break
        hashes[left] = mix(hashes[left] * _PLACE[0] + (window[starts[left] + at] & _KEPT[np.minimum(length[left] - at, 8)]))
        at += 8
        left = left[length[left] > at]
    feeds = np.flatnonzero(np.frombuffer(data, np.uint8) == 10) if data else np.zeros(0, np.int64)
    lines = np.searchsorted(starts, feeds)
    return hashes, np.concatenate([[0], lines, [len(starts)]]) if texts else np.zeros(1, np.int64)


def combine(hashes: np.ndarray, width: int) -> np.ndarray:
    """Hashes of every run of ``width`` consecutive words; empty with fewer words."""
    n = len(hashes) - width + 1
    if n < 1:
        return np.zeros(0, np.uint64)
    out = hashes[:n]
    for i in range(1, width):
        out = mix(out * np.uint64(0x9E3779B97F4A7C15) + hashes[i : i + n])
    return out
