"""Finding licence notices by conditional compression.

A notice may differ from its template in a few words. If the template is cut into one piece more
than that, one piece stands in the notice unchanged, so places where a piece occurs are all the
places to look at. The words there are compressed on their own and with the template as a zstandard
raw dictionary. Where the template saves a significant share of the bytes, the exact differences in
wording confirm it, so versions and variants that compress alike are told apart.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterator
from difflib import SequenceMatcher

import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablesync.llm.batches import SLICE_BYTES, slices
from tablesync.llm.license_texts import CALLED, TEMPLATES

#: Letters and numbers are words of their own, so "GPLv2" and "GPL v2.0" nearly agree.
WORD = re.compile(r"[^\W\d_]+|\d+(?:\.\d+)*")
#: Words that are passed over.
ARTICLES = {"the", "a", "an", "either"}
SPELLINGS = {"licence": "license", "licences": "licenses", "licenced": "licensed", "https": "http"}
#: Share of a template's words that may differ.
DIFFERENT = 0.1
#: Share of bytes that a template saves at least on a notice of its wording.
SIGNIFICANT = 0.2
#: Words that tell licences apart: a notice that differs in one of them is another licence's.
NAMING = {"affero", "lesser", "apache", "mozilla", "mit", "bsd", "isc", "gpl", "lgpl", "agpl", "mpl", "nc", "nd", "sa", "noncommercial", "sharealike", "noderivatives"}


def plain_word(word: str) -> str:
    """A word as it is compared: lower case, one spelling, numbers without a final ".0"."""
    word = word.lower()
    while word.endswith(".0"):
        word = word[:-2]
    return SPELLINGS.get(word, word)


def plain_words(text: str) -> list[str]:
    return [word for word in map(plain_word, WORD.findall(text)) if word not in ARTICLES]


class LicenseFinder:
    """Finds the notices in a text; remembers wordings that it has judged, as notices repeat a lot."""

    def __init__(self, templates: list[tuple[str, str]]):
        unique = dict.fromkeys((name, tuple(plain_words(text))) for name, text in templates)
        self.templates = [(name, list(words)) for name, words in unique if words]
        self.plain = zstandard.ZstdCompressor(level=3)
        #: By a piece's longest word: by that word's place and the piece's length, the templates and places of each piece.
        self.pieces: dict[str, dict] = defaultdict(lambda: defaultdict(lambda: defaultdict(list)))
        for at, (_, words) in enumerate(self.templates):
            parts = int(DIFFERENT * len(words)) + 1
            cuts = [len(words) * part // parts for part in range(parts + 1)]
            for start, end in zip(cuts, cuts[1:]):
                longest = max(range(start, end), key=lambda k: len(words[k]))
                self.pieces[words[longest]][longest - start, end - start][tuple(words[start:end])].append((at, start))
        known = {name for name, _ in self.templates}
        self.names = {tuple(plain_words(called)): name for name, called in CALLED if name in known}
        self.longest_name = max(map(len, self.names), default=0)
        self.known: dict[tuple, tuple | None] = {}

    def saved(self, wanted: list[str], words: list[str]) -> float:
        """Share of bytes that the wanted words save when the others are compressed."""
        data = " ".join(words).encode()
        given = zstandard.ZstdCompressionDict(" ".join(wanted).encode(), dict_type=zstandard.DICT_TYPE_RAWCONTENT)
        return round(1 - len(zstandard.ZstdCompressor(level=3, dict_data=given).compress(data)) / len(self.plain.compress(data)), 4)

    def judge(self, at: int, wording: str) -> tuple | None:
        """First and last word of the notice, bytes saved, and the words missing and added, or None if template ``at`` does not fit."""
        wanted, words = self.templates[at][1], wording.split()
        saved = self.saved(wanted, words)
        if saved < SIGNIFICANT:
            return None
        steps = SequenceMatcher(None, wanted, words, autojunk=False).get_opcodes()
        first, last = 0, len(words)
        # Text before and after the notice is not part of it.
        kind, a, b, c, d = steps[0]
        if kind != "equal":
            first = max(c, d - (b - a))
            steps[0] = kind, a, b, first, d
        kind, a, b, c, d = steps[-1]
        if kind != "equal":
            last = min(d, c + (b - a))
            steps[-1] = kind, a, b, c, last
        missing = [word for kind, a, b, _, _ in steps if kind != "equal" for word in wanted[a:b]]
        added = [word for kind, _, _, c, d in steps if kind != "equal" for word in words[c:d]]
        if len(missing) + len(added) > DIFFERENT * len(wanted):
            return None
        if NAMING.intersection(missing + added) or any(word[0].isdigit() for word in missing):
            return None
        return first, last, saved, missing, added

    def places(self, words: list[str]) -> Iterator[tuple[int, int, int]]:
        """Each template and the first and last word between which it may stand."""
        starts = defaultdict(set)
        for place, word in enumerate(words):
            for (before, size), pieces in self.pieces[word].items() if word in self.pieces else ():
                if place >= before:
                    for at, start in pieces.get(tuple(words[place - before : place - before + size]), ()):
                        starts[at].add(place - before - start)
        for at, found in starts.items():
            size = len(self.templates[at][1])
            spare = int(DIFFERENT * size)
            group: list[int] = []
            for start in [*sorted(found), None]:
                if group and (start is None or start > group[0] + 2 * spare):
                    yield at, max(0, group[0] - spare), min(len(words), group[-1] + size + spare)
                    group = []
                group.append(start)

    def find(self, text: str | None) -> list[tuple]:
        """Notices of a text: start, end (characters), licence, bytes saved, missing and added words."""
        if not text or self.pieces.keys().isdisjoint(map(plain_word, set(WORD.findall(text)))):
            return []
        spans = [(match.start(), match.end(), word) for match in WORD.finditer(text) if (word := plain_word(match[0])) not in ARTICLES]
        words = [word for _, _, word in spans]
        fitting = []
        for at, first, last in self.places(words):
            name, wanted = self.templates[at]
            key = at, " ".join(words[first:last])
            if key not in self.known:
                if len(self.known) > 20_000:
                    self.known.clear()
                self.known[key] = self.judge(*key)
            if self.known[key]:
                start, end, saved, missing, added = self.known[key]
                # "MIT-0" is not "MIT": an identifier that goes on is another one.
                if not re.match(r"-\w", text[spans[first + end - 1][1] :][:2]):
                    fitting.append((2 * len(missing) + len(added) - len(wanted), at, first + start, first + end, name, saved, missing, added))
        # Of notices that overlap, the one with the most words in common stays.
        taken = bytearray(len(words))
        found = []
        for _, _, first, last, *notice in sorted(fitting):
            if not any(taken[first:last]):
                taken[first:last] = b"\1" * (last - first)
                found.append((first, last, *notice))
        for notice in found:  # grows by the names that follow
            further = self.further_name(text, spans, notice[1])
            if further and not any(taken[further[0] : further[1]]):
                taken[further[0] : further[1]] = b"\1" * (further[1] - further[0])
                found.append(further)
        return [(spans[first][0], self.closed(text, spans[last - 1][1]), *notice) for first, last, *notice in sorted(found)]

    def further_name(self, text: str, spans: list[tuple], at: int) -> tuple | None:
        """The licence that goes on a notice ending before word ``at``, as in "MIT or Apache-2.0"."""
        first = at
        while first < min(len(spans), at + 2) and spans[first][2] in ("and", "or"):
            first += 1
        between = text[spans[at - 1][1] : spans[at][0]] if at < len(spans) else "."
        if re.search(r"[.;:!?]" if first > at else r"[^ ,/&]|^ *$", between):
            return None
        for size in range(self.longest_name, 0, -1):
            words = tuple(word for _, _, word in spans[first : first + size])
            if len(words) == size and words in self.names and not re.match(r"-\w", text[spans[first + size - 1][1] :][:2]):
                return first, first + size, self.names[words], self.saved(words, words), [], []
        return None

    @staticmethod
    def closed(text: str, end: int) -> int:
        """The end of a notice with the punctuation that closes it."""
        return re.compile(r"/?[)\"'\]]*[.!]?").match(text, end).end()


def find_licenses(df: DataFrame, doc_id: str = "doc_id", text: str = "text", templates: list[tuple[str, str]] | None = None) -> DataFrame:
    """One row per licence notice: ``doc_id``, ``start`` and ``end`` in characters, ``license``,
    ``saved`` (share of bytes that the template saves), ``missing`` and ``added`` words.

    Whole texts are searched, and each of several notices has a row of its own. Words are compared
    without case, articles and punctuation. Null and empty texts have no notices; a repeated row's
    notices repeat.
    """
    chosen = templates or TEMPLATES
    texts = df.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text"))
    kind = texts.schema["doc_id"].dataType.simpleString()
    schema = f"doc_id {kind}, start int, end int, license string, saved double, missing array<string>, added array<string>"
    types = [pa.int32(), pa.int32(), pa.string(), pa.float64(), pa.list_(pa.string()), pa.list_(pa.string())]
    names = ["doc_id", "start", "end", "license", "saved", "missing", "added"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        finder = LicenseFinder(chosen)
        for batch in batches:
            for part in slices(batch, 1, SLICE_BYTES):
                found = [(row, *notice) for row, value in enumerate(part.column(1).to_pylist()) for notice in finder.find(value)]
                if found:
                    rows, *columns = zip(*found)
                    ids = part.column(0).take(pa.array(rows))
                    yield pa.RecordBatch.from_arrays([ids, *(pa.array(x, kind) for x, kind in zip(columns, types))], names=names)

    return texts.mapInArrow(run, schema)
