"""Finding long repeated windows through blocks that the text itself chooses.

Of all short blocks inside a window, the one with the smallest hash is the window's anchor. Equal
windows have equal anchors, wherever they stand, so only windows that share an anchor need to be
compared. Neighbouring windows mostly share theirs: a text has one run of windows, and one row, for
every few dozen positions.

``tokens`` are numbers that stand for the text's units: bytes, or hashes of words.
"""

from __future__ import annotations

import numpy as np

BASE = 0x9E3779B97F4A7C15
#: Powers of BASE and of its inverse, both modulo 2^64; they grow with the longest text seen.
_POWERS = [np.ones(1, np.uint64), np.ones(1, np.uint64)]


def powers(size: int) -> tuple[np.ndarray, np.ndarray]:
    if len(_POWERS[0]) < size:
        for slot, base in enumerate((BASE, pow(BASE, -1, 1 << 64))):
            table = np.full(max(size, 1 << 16), base, np.uint64)
            table[0] = 1
            _POWERS[slot] = np.multiply.accumulate(table)
    return _POWERS[0], _POWERS[1]


def mix(values: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values, one to one."""
    values = (values ^ values >> np.uint64(32)) * np.uint64(0xD6E8FEB86659FD93)
    return values ^ values >> np.uint64(32)


def prefix_sums(tokens: np.ndarray) -> np.ndarray:
    """Sums from which ``span_hashes`` gets the hash of any span."""
    out = np.zeros(len(tokens) + 1, np.uint64)
    np.cumsum((tokens + np.uint64(1)) * powers(len(tokens) + 1)[0][: len(tokens)], out=out[1:])
    return out


def span_hashes(sums: np.ndarray, start: np.ndarray | slice, end: np.ndarray | slice) -> np.ndarray:
    """The hash of each span of tokens; equal spans have equal hashes at any position."""
    return mix((sums[end] - sums[start]) * powers(len(sums))[1][: len(sums)][start])


def word_spans(data: bytes) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start and end of each word of UTF-8 text, cut at ASCII blanks, and the word's hash."""
    codes = np.frombuffer(data, np.uint8)
    inside = np.zeros(len(codes) + 2, np.int8)
    inside[1:-1] = (codes != 32) & ((codes < 9) | (codes > 13))
    edges = np.diff(inside)
    start, end = np.flatnonzero(edges == 1), np.flatnonzero(edges == -1)
    return start, end, span_hashes(prefix_sums(codes.astype(np.uint64)), start, end)


def sliding_least(values: np.ndarray, width: int) -> np.ndarray:
    """The least of every ``width`` neighbouring values."""
    count = len(values) - width + 1
    padded = np.full(-(-len(values) // width) * width, np.iinfo(np.uint64).max, np.uint64)
    padded[: len(values)] = values
    blocks = padded.reshape(-1, width)
    ahead = np.minimum.accumulate(blocks, axis=1).ravel()
    back = np.minimum.accumulate(blocks[:, ::-1], axis=1)[:, ::-1].ravel()
    return np.minimum(back[:count], ahead[width - 1 : width - 1 + count])


def window_anchors(sums: np.ndarray, window: int, block: int) -> np.ndarray:
    """The anchor of each window of ``window`` tokens, over its blocks of ``block`` tokens."""
    if len(sums) <= window:
        return np.zeros(0, np.uint64)
    return sliding_least(span_hashes(sums, slice(None, -block), slice(block, None)), window - block + 1)


def runs(sums: np.ndarray, window: int, block: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Runs of windows with one anchor at one place: first window, number of windows, anchor, hash of all they cover."""
    anchors = window_anchors(sums, window, block)
    if not len(anchors):
        return np.zeros(0, np.int64), np.zeros(0, np.int64), anchors, anchors
    # A window whose first block is its anchor is the last one with the anchor at that place.
    leaves = span_hashes(sums, slice(0, len(anchors)), slice(block, block + len(anchors))) == anchors
    start = np.flatnonzero(np.append(True, (anchors[1:] != anchors[:-1]) | leaves[:-1]))
    count = np.diff(np.append(start, len(anchors)))
    return start, count, anchors[start], span_hashes(sums, start, start + count - 1 + window)
