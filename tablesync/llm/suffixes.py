"""Repeated intervals of text collections by merging Burrows-Wheeler transforms.

The texts of a collection are dealt out to shards. Each shard has its suffixes in sorted order and
its transform: the symbol before each suffix. The shards are merged without sorting the suffixes
again: starting from any interleave of the shards, each round reads the symbols before the
suffixes in interleaved order and moves every place behind its symbol, stably. After n rounds the
interleave is right for the first n symbols, and places not told apart share a prefix of n symbols.

A symbol is a block of STRIDE bytes, so a round settles that many bytes. The suffix after a symbol
starts STRIDE bytes on; every byte position starts a suffix.

Places and symbols are 32-bit numbers, and temporary arrays end with the function that needs them: a
collection takes about 50 times its size in memory.
"""

from __future__ import annotations

import numpy as np

from tablesync.llm.anchors import prefix_sums, span_hashes

STRIDE = 40
SHARDS = 16
#: Bytes hashed at once.
PIECE = 1 << 15


def symbol_hashes(data: bytes) -> np.ndarray:
    """The hash of the symbol at each position that has STRIDE bytes left."""
    codes = np.frombuffer(data, np.uint8)
    out = np.empty(max(0, len(codes) - STRIDE + 1), np.uint64)
    for at in range(0, len(out), PIECE):
        sums = prefix_sums(codes[at : at + PIECE + STRIDE - 1].astype(np.uint64))
        out[at : at + PIECE] = span_hashes(sums, slice(None, -STRIDE), slice(STRIDE, None))
    return out


def stable_order(values: np.ndarray) -> np.ndarray:
    """Stable order of values from 0 to 2^31, by two rounds on 16 bits."""
    order = np.argsort((values & 0xFFFF).astype(np.uint16), kind="stable").astype(np.int32)
    return order[np.argsort((values >> 16).astype(np.uint16)[order], kind="stable")]


def numbered(new: np.ndarray) -> np.ndarray:
    """The number of each place's group, from 0, where ``new`` marks the groups' first places."""
    return np.cumsum(new, dtype=np.int32) - np.int32(1)


def suffix_order(symbols: np.ndarray, after: np.ndarray, depth: int) -> np.ndarray:
    """Suffixes in the order of their first ``depth`` symbols; ``after`` is the suffix one symbol on, or -1."""
    rank, jump, reached = symbols, after, 1
    order = stable_order(rank)
    while reached < depth and (np.diff(rank[order]) == 0).any():
        second = np.where(jump >= 0, rank[jump] + np.int32(1), np.int32(0))
        order = stable_order(second)
        order = order[stable_order(rank[order])]
        new = (np.diff(rank[order], prepend=np.int32(-1)) != 0) | (np.diff(second[order], prepend=np.int32(-1)) != 0)
        rank = np.empty_like(rank)
        rank[order] = numbered(new)
        jump = np.where(jump >= 0, jump[jump], np.int32(-1))
        reached *= 2
    return order


def merge_transforms(transforms: list[np.ndarray], ends: list[int], rounds: int) -> tuple[np.ndarray, np.ndarray]:
    """Interleave shards by their transforms: the shard at each place, and the place's group.

    A transform's symbol is -1 where a string begins. ``ends`` counts each shard's empty suffixes,
    which come first. Places of one group share their first ``rounds`` symbols.
    """
    symbols = np.concatenate(transforms)
    shard = np.repeat(np.arange(len(transforms), dtype=np.uint8), [len(x) for x in transforms])
    group = np.zeros(len(symbols), np.int32)
    first = np.repeat(np.arange(len(ends), dtype=np.uint8), ends)
    for _ in range(rounds):
        read = np.empty_like(symbols)
        read[np.argsort(shard, kind="stable")] = symbols  # each place takes its shard's next symbol
        places = np.flatnonzero(read >= 0).astype(np.int32)
        places = places[stable_order(read[places])]
        new = (np.diff(read[places], prepend=np.int32(-1)) != 0) | (np.diff(group[places], prepend=np.int32(-1)) != 0)
        shard = np.concatenate([first, shard[places]])
        group = np.concatenate([np.arange(len(first), dtype=np.int32), np.int32(len(first)) + numbered(new)])
    return shard, group


def shared_symbols(data: bytes) -> np.ndarray:
    """For each position: does the symbol there occur more than once?"""
    hashes = symbol_hashes(data)
    order = np.argsort(hashes)
    hashes = hashes[order]
    same = np.append(hashes[1:] == hashes[:-1], False)
    same[1:] |= same[:-1].copy()
    shared = np.zeros(len(data) + 1, np.int8)
    shared[order] = same
    return shared


def repeated_starts(texts: list[bytes], length: int) -> list[np.ndarray]:
    """For each position of each text: does its string of ``length`` bytes start anywhere else too?

    Strings do not cross texts. ``length`` is a multiple of STRIDE. Only stretches whose symbols all
    occur more than once are merged; a string with any other symbol cannot be repeated.
    """
    out = [np.zeros(len(text), bool) for text in texts]
    if sum(map(len, texts)) < length:
        return out
    shared = shared_symbols(b"".join(texts))
    parts, at = [], 0
    for row, text in enumerate(texts):
        own = shared[at : at + len(text) + 1].copy()
        own[max(0, len(text) - STRIDE + 1) :] = 0  # symbols do not cross texts
        edges = np.flatnonzero(np.diff(own, prepend=0)).reshape(-1, 2)
        parts += [(row, start, end + STRIDE - 1) for start, end in edges.tolist() if end + STRIDE - 1 - start >= length]
        at += len(text)
    if len(parts) > 1 or parts and parts[0][2] - parts[0][1] > length:
        for (row, start, end), found in zip(parts, merged_starts([texts[row][start:end] for row, start, end in parts], length)):
            out[row][start:end] |= found
    return out


def numbered_symbols(texts: list[bytes], sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The number of the symbol at each position, that of the symbol before it (-1: none), and which are cut off.

    Every text is followed by an end mark, which ``sizes`` counts. Symbols cut off by the text's end are empty
    suffixes, each with its own number; they come first.
    """
    ends = np.cumsum(sizes, dtype=np.int32)
    position = np.arange(ends[-1], dtype=np.int32)
    empty = np.repeat(ends, sizes) - position <= STRIDE
    whole = np.flatnonzero(~empty)
    hashes = symbol_hashes(b"\0".join(texts) + b"\0")[whole]
    order = np.argsort(hashes)
    hashes = hashes[order]
    number = numbered(empty)
    number[whole[order]] = np.int32(empty.sum()) + np.cumsum(np.diff(hashes, prepend=hashes[:1]) != 0, dtype=np.int32)
    before = np.full_like(number, -1)
    before[STRIDE:] = number[:-STRIDE]
    before[position - np.repeat(ends - sizes, sizes) < STRIDE] = -1
    return number, before, empty


def merged_starts(texts: list[bytes], length: int) -> list[np.ndarray]:
    """As ``repeated_starts``, by merging the transforms of all suffixes of the texts."""
    sizes = np.array([len(text) + 1 for text in texts], np.int32)
    number, before, empty = numbered_symbols(texts, sizes)
    total, count = len(number), min(SHARDS, len(texts))
    shard_of = np.repeat((np.arange(len(texts)) % count).astype(np.uint8), sizes)
    local = np.empty(total, np.int32)
    transforms, suffixes, empties = [], [], []
    for shard in range(count):
        own = np.flatnonzero(shard_of == shard).astype(np.int32)
        local[own] = np.arange(len(own), dtype=np.int32)
        after = np.where(empty[own], np.int32(-1), local[np.minimum(own + STRIDE, total - 1)])
        suffixes.append(own[suffix_order(number[own], after, length // STRIDE)])
        transforms.append(before[suffixes[-1]])
        empties.append(int(empty[own].sum()))
    del number, before, empty, local
    shard, group = merge_transforms(transforms, empties, length // STRIDE)
    repeated = np.zeros(total, bool)
    same = np.append(group[1:] == group[:-1], False)
    same[1:] |= same[:-1].copy()
    repeated[np.concatenate(suffixes)] = same[np.argsort(shard, kind="stable")]
    return [part[:-1] for part in np.split(repeated, np.cumsum(sizes)[:-1])]
