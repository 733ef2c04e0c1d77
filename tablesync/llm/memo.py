"""Token ids of whole texts through a bounded memo of their white-space separated chunks."""

from __future__ import annotations

import re
from collections.abc import Callable

#: A chunk is a run of blanks and the word after it. Both tokenizer families used here never let a
#: token cross from a word into the blanks that follow it, so chunks can be encoded one by one.
CHUNK = re.compile(r"[ \n\t\r]*[^ \n\t\r]+|[ \n\t\r]+")
#: Other characters that some patterns take for white space; a text holding one is encoded whole.
RARE_BLANK = re.compile(r"[\x0b\x0c\x1c-\x1f\x85\xa0  -     　]")


#: Full stops and commas between a letter and a blank; tokenizers that drop blanks encode them apart.
POINTS = re.compile(r"(?<=[a-z\xe0-\xf6\xf8-\xff])([.,]+)(?= )")


def with_blanks(text: str) -> list[str]:
    """Chunks for tokenizers that keep white space: a word and the blanks before it."""
    return [text] if RARE_BLANK.search(text) else CHUNK.findall(text)


def without_blanks(text: str) -> list[str]:
    """Chunks for tokenizers that drop white space and ignore case: words, and signs after them."""
    if text.isascii():
        text = text.lower()
    return POINTS.sub(r" \1", text.replace("\n", " ").replace("\t", " ").replace("\r", " ")).split(" ")


class ChunkMemo:
    """Encodes texts by encoding each distinct chunk once.

    ``encode`` turns a list of distinct chunks into their ids, each as little-endian 32-bit
    integers. Once the memo holds ``most`` chunks, only those that the texts at hand use stay, so
    memory is bounded however many words the corpus has; results do not depend on it. With ``rare``,
    chunks met only once so far are forgotten whenever there are more than that many of them: most
    words of a large corpus never come again.
    """

    def __init__(
        self, encode: Callable[[list[str]], list[bytes]], chunks: Callable[[str], list[str]] = with_blanks,
        most: int = 300_000, longest: int = 64, rare: int | None = None,
    ):
        self.encode, self.chunks, self.most, self.longest, self.rare = encode, chunks, most, longest, rare
        self.known: dict[str, bytes] = {}
        self.once: set[str] = set()

    def ids(self, texts: list[str]) -> list[bytes]:
        rows = [self.chunks(text) for text in texts]
        used = set().union(*rows)
        if len(self.known) > self.most:
            self.known = {chunk: self.known[chunk] for chunk in used if chunk in self.known}
            self.once.clear()
        known = self.known
        missing = [chunk for chunk in used if chunk not in known]
        known.update(zip(missing, self.encode(missing)))
        found = [b"".join(map(known.__getitem__, row)) for row in rows]
        for chunk in missing:
            if len(chunk) > self.longest:
                del known[chunk]
        if self.rare is not None:
            self.once -= used
            if len(self.once) > self.rare:
                for chunk in self.once:
                    del known[chunk]
                self.once = set()
            self.once.update(chunk for chunk in missing if len(chunk) <= self.longest)
        return found
