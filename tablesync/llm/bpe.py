"""Byte-level BPE encoding and decoding by merge replay.

The words of a block of texts are laid end to end as byte tokens. An inverted index maps each
token pair (by the token it merges into) to the positions where it occurs. Merges are applied to
all words at once in rank order; a merge touches only the pairs beside it, whose new positions go
into the index. Distinct words are encoded once and remembered in a bounded memo per worker.
"""

from __future__ import annotations

import base64
import hashlib
import heapq

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame

from tablesync.llm.batches import append_columns, int_lists, list_buffers, texts_of
from tablesync.llm.memo import ChunkMemo

#: The split pattern published with byte-level BPE vocabularies: contractions, words, numbers, signs, blanks.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


def read_ranks(path: str) -> dict[bytes, int]:
    """Read a rank file: one base64 token and its rank per line."""
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in (line.split() for line in lines if line.strip())}


class MergeReplay:
    """Replays the merges of a vocabulary on many words together."""

    def __init__(self, ranks: dict[bytes, int]):
        self.ranks = ranks
        self.size = max(ranks.values()) + 1
        self.first = np.array([ranks[bytes([byte])] for byte in range(256)], np.int32)
        # Every pair of tokens that merges into a token, sorted by left * size + right.
        pairs = sorted(
            (ranks[token[:cut]] * self.size + ranks[token[cut:]], rank)
            for token, rank in ranks.items() for cut in range(1, len(token))
            if token[:cut] in ranks and token[cut:] in ranks
        )
        self.pairs = np.array([key for key, _ in pairs] + [1 << 62], np.int64)
        self.merged = np.array([rank for _, rank in pairs] + [-1], np.int32)

    def merges(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """The token each pair of neighbours merges into, or -1; ends of words are negative tokens."""
        keys = left.astype(np.int64) * self.size + right
        at = np.searchsorted(self.pairs, keys)
        return np.where((self.pairs[at] == keys) & (left >= 0) & (right >= 0), self.merged[at], -1)

    def encode(self, words: list[bytes]) -> list[bytes]:
        """Ids of each word, as little-endian 32-bit integers."""
        ranks = self.ranks
        out = [ranks[word].to_bytes(4, "little") if word in ranks else b"" for word in words]
        slots = [slot for slot, word in enumerate(words) if word not in ranks and word]
        if not slots:
            return out
        lengths = np.array([len(words[slot]) for slot in slots])
        starts = np.cumsum(lengths + 1) - lengths  # one end mark before each word, one after the last
        token = np.full(starts[-1] + lengths[-1] + 1, -1, np.int32)
        inside = np.ones(len(token), bool)
        inside[starts - 1] = inside[-1] = False
        token[inside] = self.first[np.frombuffer(b"".join([words[slot] for slot in slots]), np.uint8)]
        odd = self._replay(token)
        kept = token >= 0
        counts = np.add.reduceat(kept, starts, dtype=np.int64)
        ids, ends = token[kept].tobytes(), (4 * np.cumsum(counts)).tolist()
        for slot, start, end in zip(slots, [0, *ends], ends):
            out[slot] = ids[start:end]
        for word in np.unique(np.searchsorted(starts, odd, "right") - 1).tolist():
            out[slots[word]] = self.encode_one(words[slots[word]])
        return out

    def _replay(self, token: np.ndarray) -> np.ndarray:
        """Merge ``token`` in place; tokens taken into their left neighbour become -2.

        Returns positions in words where a merge made a pair of lower rank than its own. Such a
        pair comes before the word's other pairs, so those words have to be encoded one by one.
        """
        after = np.arange(1, len(token) + 1, dtype=np.int32)
        before = np.arange(-1, len(token) - 1, dtype=np.int32)
        merge = np.append(self.merges(token[:-1], token[1:]), np.int32(-1))  # of each token and the next
        index: dict[int, list[np.ndarray]] = {}
        queue: list[int] = []
        odd = [np.zeros(0, np.int64)]

        def add(found: np.ndarray, at: np.ndarray) -> None:
            order = np.argsort(found, kind="stable")
            found, at = found[order], at[order]
            cuts = np.flatnonzero(found[1:] != found[:-1]) + 1
            bounds = [0, *cuts.tolist(), len(found)]
            for rank, start, end in zip(found[bounds[:-1]].tolist(), bounds, bounds[1:]):
                if rank in index:
                    index[rank].append(at[start:end])
                else:
                    index[rank] = [at[start:end]]
                    heapq.heappush(queue, rank)

        if len(at := np.flatnonzero(merge >= 0)):
            add(merge[at], at)
        while queue:
            rank = heapq.heappop(queue)
            lists = index.pop(rank)
            at = lists[0] if len(lists) == 1 else np.unique(np.concatenate(lists))
            at = at[merge[at] == rank]  # the others lost a token to an earlier merge
            if not len(at):
                continue
            chained = after[at[:-1]] == at[1:]
            if chained.any():  # as in "aaa": every second pair of a chain, from the left
                number = np.arange(len(at))
                head = np.maximum.accumulate(np.where(np.append(False, chained), 0, number))
                at = at[(number - head) % 2 == 0]
            taken = after[at]
            token[at], token[taken], merge[taken] = rank, -2, -1
            after[at] = following = after[taken]
            before[following] = at
            touched = np.concatenate([before[at], at])
            merge[touched] = new = self.merges(token[touched], token[after[touched]])
            live = new >= 0
            if live.any():
                new, touched = new[live], touched[live]
                odd.append(touched[new < rank])
                add(new, touched)
        return np.concatenate(odd)

    def encode_one(self, word: bytes) -> bytes:
        """Ids of one word: the lowest merge first, leftmost on a tie, whatever merges came before."""
        part = {at: word[at : at + 1] for at in range(len(word))}
        after = {at: at + 1 for at in range(len(word))}
        before = {at + 1: at for at in range(len(word))}
        heap = [(self.ranks[word[at : at + 2]], at) for at in range(len(word) - 1) if word[at : at + 2] in self.ranks]
        heapq.heapify(heap)
        while heap:
            rank, at = heapq.heappop(heap)
            if at not in part or (right := after[at]) not in part or self.ranks.get(part[at] + part[right]) != rank:
                continue
            part[at] += part.pop(right)
            after[at] = after[right]
            before[after[at]] = at
            for left in (before.get(at), at):
                if left is not None and after[left] in part:
                    new = self.ranks.get(part[left] + part[after[left]])
                    if new is not None:
                        heapq.heappush(heap, (new, left))
        return np.array([self.ranks[value] for value in part.values()], "<u4").tobytes()


class TextEncoder:
    """Encodes whole texts: splits them by ``PATTERN`` and replays the merges on new words."""

    def __init__(self, ranks: dict[bytes, int]):
        self.replay = MergeReplay(ranks)
        self.split = regex.compile(PATTERN).findall
        self.memo = ChunkMemo(self._chunks)

    def _chunks(self, chunks: list[str]) -> list[bytes]:
        pieces = [self.split(chunk) for chunk in chunks]
        words = list({word for row in pieces for word in row})
        ids = dict(zip(words, self.replay.encode([word.encode() for word in words])))
        return [b"".join([ids[word] for word in row]) for row in pieces]

    def encode(self, texts: list[str]) -> list[bytes]:
        return self.memo.ids(texts)


#: Bytes of text whose new words are replayed together: more text shares the cost of walking the ranks.
ENCODED_TOGETHER = 8 << 20

#: The encoder of this worker process for each vocabulary, so that tasks share its memo.
_ENCODERS: dict[str, TextEncoder] = {}


def encoder_of(key: str, ranks: dict[bytes, int]) -> TextEncoder:
    if key not in _ENCODERS:
        _ENCODERS[key] = TextEncoder(ranks)
    return _ENCODERS[key]


def encode_texts(df: DataFrame, ranks: dict[bytes, int], text: str = "text", ids: str = "ids") -> DataFrame:
    """Replace column ``text`` by ``ids``, its token ids (``array<int>``), without special tokens.

    A null text counts as empty and gives an empty array. Other columns pass through; one that is
    already named like ``ids`` is replaced. Repeated rows are encoded like any other.
    """
    key = hashlib.sha256(repr(sorted(ranks.items())).encode()).hexdigest()

    def compute(array: pa.Array) -> list[pa.Array]:
        return [int_lists(encoder_of(key, ranks).encode(texts_of(array)))]

    return append_columns(df, text, f"`{ids}` array<int>", compute, drop=True, most=ENCODED_TOGETHER)


def decoder(ranks: dict[bytes, int]):
    """A function from an array of id lists to the bytes they stand for; null gives empty bytes."""
    token = [b""] * (max(ranks.values()) + 1)
    for value, rank in ranks.items():
        token[rank] = value

    def decode(array: pa.Array) -> pa.Array:
        rows = (np.frombuffer(row, "<i4").tolist() for row in list_buffers(array))
        return pa.array([b"".join(map(token.__getitem__, row)) for row in rows], pa.binary())

    return decode


def decode_ids(df: DataFrame, ranks: dict[bytes, int], ids: str = "ids", decoded: str = "decoded") -> DataFrame:
    """Add column ``decoded``, the bytes that the token ids stand for (null ids: empty)."""
    decode = decoder(ranks)
    return append_columns(df, ids, f"`{decoded}` binary", lambda array: [decode(array)])
