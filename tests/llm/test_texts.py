"""Text operators against brute-force versions, on small texts made up for the tests."""

import os
import random
import tracemalloc
import zlib

import numpy as np
import pytest
import tiktoken
import xxhash
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tablesync.llm import bpe, byte_repeats, graphs, licenses, memo, packing, simhash, spotsigs, suffixes, toxicity, word_repeats
from tablesync.llm.license_texts import APACHE, BSD, GNU, MIT, TEMPLATES

SCHEMA = "doc_id long, text string, ids string, spans int, Kept string, n_words string"


def frame(spark, texts):
    """Texts with ids from 0 and extra columns whose names the operators use themselves."""
    return spark.createDataFrame([(at, text, "x", 1, "y", None) for at, text in enumerate(texts)], SCHEMA)


@pytest.fixture(scope="module")
def texts():
    random.seed(5)
    words = ["".join(random.choices("abcdeé", k=random.randint(1, 8))) for _ in range(300)]
    base = random.choices(words, k=400)
    near = [*base[:150], "changed", *base[151:]]
    return [
        None, "", " \n ", "one", "It's  12 o'clock!\n\tnaïve — 日本語 🎉", " ".join(base), " ".join(base), " ".join(near),
        "start " + " ".join(base[100:170]) + " end", "a" * 3000, "z y " * 400, " ".join(random.choices(words, k=3000)), " ".join(base[:80] * 3),
    ]


def vocabulary(name):
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def test_bpe_matches_the_library_and_decodes_back(spark, texts):
    ranks = bpe.read_ranks(vocabulary("byte_bpe_multi_50k.tiktoken"))
    library = tiktoken.Encoding("own", pat_str=bpe.PATTERN, mergeable_ranks=ranks, special_tokens={})
    rows = bpe.decode_ids(bpe.encode_texts(frame(spark, texts), ranks), ranks).collect()
    for row in rows:
        text = texts[row.doc_id] or ""
        assert row.ids == library.encode_ordinary(text)
        assert bytes(row.decoded) == text.encode()
    assert len(rows) == len(texts)


def test_bpe_words_with_merges_out_of_order():
    ranks = {bytes([code]): code + 10 for code in range(256)} | {b"ab": 400, b"bc": 300, b"abab": 5, b"abc": 350}
    encoder = bpe.MergeReplay(ranks)
    words = ["".join(word).encode() for word in [random.choices("abc", k=9) for _ in range(300)]]
    assert encoder.encode(words) == [
        ranks[word].to_bytes(4, "little") if word in ranks else encoder.encode_one(word) for word in words]


def test_packing_cuts_each_document_into_powers_of_two(spark, texts):
    path = vocabulary("word_bpe_49k.json")
    library = Tokenizer.from_file(path)
    with open(path, encoding="utf-8") as file:
        definition = file.read()
    rows = packing.pack_texts(frame(spark, texts), definition, end_id=1, longest=256).orderBy("doc_id", "start").collect()
    found = {}
    for row in rows:
        assert len(row.ids) == row.length == 1 << row.bucket <= 256
        assert row.start == len(found.setdefault(row.doc_id, []))
        found[row.doc_id] += row.ids
    assert found == {at: [*library.encode(text or "", add_special_tokens=False).ids, 1] for at, text in enumerate(texts)}
    assert len({row.sequence_id for row in rows}) == len(rows)
    sums = packing.pack_texts(frame(spark, texts), definition, 1, longest=256, checksums=True).collect()
    assert sorted(row.ids_crc32 for row in sums) == sorted(zlib.crc32(np.array(row.ids, "<u4").tobytes()) for row in rows)


@pytest.mark.parametrize("together", [byte_repeats.TOGETHER, 0])
def test_byte_strings_that_occur_twice_go(spark, texts, together, monkeypatch):
    monkeypatch.setattr(byte_repeats, "TOGETHER", together)  # 0: count all windows by hash
    shared = texts[5][300:1000]
    texts = [*texts, *(f"{'x' * at}{at} {shared[at * 7:]} {at}" for at in range(20))]
    docs = frame(spark, texts)
    rows = byte_repeats.without_strings(docs, byte_repeats.repeated_strings(docs, size=400)).collect()
    seen = {}
    for text in texts:
        data = (text or "").encode()
        for at in range(len(data) - 399):
            seen[data[at : at + 400]] = seen.get(data[at : at + 400], 0) + 1
    for row in rows:
        data = (texts[row.doc_id] or "").encode()
        gone = {at + step for at in range(len(data) - 399) if seen[data[at : at + 400]] > 1 for step in range(400)}
        assert bytes(row.kept) == bytes(code for at, code in enumerate(data) if at not in gone)
        assert (row.n_bytes, row.n_removed) == (len(data), len(gone))
    assert len(rows) == len(texts)


def test_merged_transforms_find_all_repeats():
    random.seed(1)
    base = bytes(random.choices(b"abc\0", k=900))
    parts = [base[at : at + random.randint(0, 600)] for at in random.choices(range(800), k=30)] + [b"a" * 300]
    seen = [part[at : at + 80] for part in parts for at in range(len(part) - 79)]
    for part, found in zip(parts, suffixes.repeated_starts(parts, 80)):
        assert found.tolist() == [len(part) - at >= 80 and seen.count(part[at : at + 80]) > 1 for at in range(len(part))]


def test_merging_takes_little_memory():
    random.seed(2)
    base = random.randbytes(2000)
    parts = [base[at : at + 700] for at in random.choices(range(1300), k=1000)]
    tracemalloc.start()
    found = suffixes.repeated_starts(parts, 400)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert sum(map(np.count_nonzero, found)) > 300_000
    assert peak < 60 * 700 * len(parts)


def test_passages_of_earlier_documents_go(spark, texts):
    docs = frame(spark, texts)
    rows = word_repeats.without_passages(docs, word_repeats.repeated_passages(docs, window=50)).orderBy("doc_id").collect()
    seen = set()
    for row in rows:
        words = (texts[row.doc_id] or "").split()
        windows = [tuple(words[at : at + 50]) for at in range(len(words) - 49)]
        gone = {at + step for at, window in enumerate(windows) if window in seen for step in range(50)}
        seen.update(windows)
        assert row.kept == " ".join(word for at, word in enumerate(words) if at not in gone)
        assert (row.n_words, row.n_removed) == (len(words), len(gone))
    assert rows[6].n_removed == 400 and rows[8].n_removed == 70


def test_simhash_groups_match_comparing_all_pairs(spark, texts):
    rows = simhash.near_duplicates(frame(spark, texts * 2)).collect()
    prints = {row.doc_id: int(row.fingerprint, 16) for row in rows}
    for at, text in enumerate(texts):
        words = (text or "").encode().lower().split()
        hashes = [xxhash.xxh64_intdigest(b" ".join(words[k : k + 3]), 42) for k in range(max(1, len(words) - 2))] if words else []
        assert prints[at] == sum(1 << bit for bit in range(64) if 2 * sum(value >> bit & 1 for value in hashes) > len(hashes))
    group = {at: at for at in prints}
    for _ in prints:
        group = {a: min(group[b] for b in prints if (prints[a] ^ prints[b]).bit_count() <= 2) for a in prints}
    assert {row.doc_id: row.component_id for row in rows} == group


def test_near_copies_are_joined_without_sending_tables_whole(spark, texts, capsys):
    rows = frame(spark, texts)
    rows.select(F.hash("text").cast("long").alias("print")).distinct().transform(simhash.links_within_two_bits).explain()
    simhash.near_duplicates(rows).explain()
    plans = capsys.readouterr().out
    assert "SortMergeJoin" in plans and "Broadcast" not in plans


def test_fingerprints_need_little_memory_beyond_the_texts():
    texts = [" ".join(f"w{at * row % 9973}" for at in range(500)) for row in range(1, 401)] + ["long text " * 50_000]
    tracemalloc.start()
    simhash.fingerprints(texts)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert peak < 40 << 20


def test_words_met_once_are_forgotten_first():
    encoded = []

    def encode(chunks):
        encoded.extend(chunks)
        return [chunk.encode() for chunk in chunks]

    known = memo.ChunkMemo(encode, str.split, most=1000, rare=20)
    for at in range(50):
        text = " ".join(["often", *(f"rare{at}x{k}" for k in range(10))])
        assert known.ids([text]) == [text.replace(" ", "").encode()]
        assert len(known.known) <= 1 + 20 + 10
    assert encoded.count("often") == 1


def test_fingerprints_within_two_bits_share_a_key():
    random.seed(2)
    patterns = simhash.golay_patterns()
    for _ in range(300):
        value = random.getrandbits(64)
        other = value ^ 1 << random.randrange(64) ^ 1 << random.randrange(64)
        rows, keys = simhash.fingerprint_keys(np.array([value, other], np.uint64), patterns)
        assert set(keys[rows == 0]) & set(keys[rows == 1])


def test_components_of_chains_and_stars(spark):
    links = [(at, at + 1) for at in range(40)] + [(100, at) for at in range(101, 130)] + [(5, 5), (7, 6), (None, 3)]
    found = dict(graphs.components(spark.createDataFrame(links, "a long, b long")).collect())
    assert found == {at: 0 for at in range(1, 41)} | {at: 100 for at in range(101, 130)}


def test_toxicity_on_held_out_texts(spark):
    random.seed(4)
    clean, rude = ["river", "stone", "garden", "letter", "window"], ["idiot", "scum"]  # made up for the test
    rows = [(" ".join(random.choices(clean, k=20) + random.choices(rude, k=2 * (at % 2))), at % 2) for at in range(400)]
    model = toxicity.fit(spark.createDataFrame([*rows[:300], (None, 0), ("", None)], "text string, toxic int"))
    scores = model.score([text for text, _ in rows[300:]])
    assert ((scores >= 0.5) == [toxic == 1 for _, toxic in rows[300:]]).mean() > 0.97
    assert all(0 <= score <= 1 for score in model.score([None, "", "a" * 10_000]))
    scored = frame(spark, [None, "garden stone", "idiot scum idiot"]).select("doc_id", toxicity.scorer(model)(F.col("text")).alias("score")).collect()
    assert scored[2].score > scored[1].score


def test_license_notices_are_found_by_wording(spark):
    notices = {
        0: "Erre thion.\nReleased under the MIT License.", 1: MIT, 2: "Intro here.\n" + APACHE + "\nThe end of it.",
        3: "This work is licensed under the GNU General Public License, version 2.", 4: "The licence to sing was theirs.", 5: None, 6: "",
    }
    rows = licenses.find_licenses(spark.createDataFrame(list(notices.items()), "doc_id long, text string")).collect()
    assert {row.doc_id: row.license for row in rows} == {0: "MIT", 1: "MIT", 2: "Apache-2.0", 3: "GPL-2.0"}
    assert notices[0][rows[0].start : rows[0].end] == "Released under the MIT License."


def test_each_license_template_finds_itself():
    finder = licenses.LicenseFinder(TEMPLATES)
    assert [(name, text) for name, text in TEMPLATES if [notice[2] for notice in finder.find(f"Intro.\n{text}\nMore.")] != [name]] == []
    own = licenses.LicenseFinder([("Own", "Use it as you like, says the author.")])
    assert [notice[2] for notice in own.find("Hello. Use it as you like, says the author. Bye.")] == ["Own"]


def test_all_licenses_of_a_text_are_found():
    finder = licenses.LicenseFinder(TEMPLATES)
    for text, names in {
        "Licensed under the MIT License. Licensed under the Apache License, Version 2.0.": ["MIT", "Apache-2.0"],
        "\n".join([MIT, APACHE, BSD, MIT]): ["MIT", "Apache-2.0", "BSD-2-Clause", "MIT"],
        "# SPDX-License-Identifier: MIT OR Apache-2.0": ["MIT", "Apache-2.0"],
        "Licensed under either of the Apache License, Version 2.0 or the MIT license.": ["Apache-2.0", "MIT"],
        "Released under the MIT License. Apache 2.0 came later.": ["MIT"],
    }.items():
        assert [notice[2] for notice in finder.find(text)] == names


def test_license_notices_that_name_another_license():
    finder = licenses.LicenseFinder(TEMPLATES)
    for text, names in {
        "Distributed under the MIT License.": ["MIT"],
        GNU.format("program", "Affero General Public License", 3): ["AGPL-3.0"],
        GNU.format("program", "Lesser General Public License", 3): ["LGPL-3.0"],
        GNU.format("program", "General Public License", 4): [],
        "SPDX-License-Identifier: MIT-0": [],
    }.items():
        assert [notice[2] for notice in finder.find(text)] == names
    gpl = licenses.LicenseFinder([("GPL-3.0", GNU.format("program", "General Public License", 3))])
    assert gpl.find(GNU.format("program", "Affero General Public License", 3)) == []


def test_spot_signatures(spark, texts):
    rows = spotsigs.fingerprint_texts(frame(spark, [*texts, "the cat sat on the mat and the dog ran"])).collect()
    assert rows[5].fingerprint == rows[6].fingerprint and rows[0].fingerprint == rows[1].fingerprint
    sets = [spotsigs.unpack(row.fingerprint) for row in rows]
    assert spotsigs.likeness(sets[5], sets[7]) > 0.9 > 0.1 > spotsigs.likeness(sets[5], sets[13])
    assert spotsigs.likeness(sets[3], sets[5], least=0.8) == 0


def test_empty_tables(spark):
    docs = frame(spark, ["x"]).limit(0)
    assert simhash.near_duplicates(docs).count() == 0
    assert word_repeats.without_passages(docs, word_repeats.repeated_passages(docs)).count() == 0
    assert byte_repeats.without_strings(docs, byte_repeats.repeated_strings(docs)).count() == 0
    assert licenses.find_licenses(docs).count() == 0
    assert toxicity.fit(docs.selectExpr("text", "1 AS toxic")).score(["x"])[0] == 0.5
