"""The stages of the corpus pipeline, on small documents made up for the tests."""

import os

from tokenizers import Tokenizer

import corpus_pipeline

SCHEMA = "doc_id long, text string, n_chars long"


def documents(spark, rows):
    return spark.createDataFrame([(at, text, len(text or "")) for at, text in rows], SCHEMA)


def test_packing_writes_the_ids_of_every_document(spark):
    texts = {1: "a river ran by the old mill " * 500, 2: "one", 3: None}
    found = {}
    for row in corpus_pipeline.pack_sequences(spark, documents(spark, texts.items()), "").orderBy("doc_id", "start").collect():
        found.setdefault(row.doc_id, []).extend(row.ids)
    library = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    assert found == {at: [*library.encode(text or "", add_special_tokens=False).ids, 1] for at, text in texts.items()}


def passage(name, size=60):
    return " ".join(f"{name}{at}" for at in range(size))


def test_one_row_of_each_group_of_near_copies_stays(spark):
    rows = [(1, passage("a")), (None, passage("a")), (None, passage("b")), (None, passage("b")), (None, passage("c")),
            (5, passage("d")), (5, passage("d")), (7, passage("e")), (7, passage("f")), (8, passage("e"))]
    kept = corpus_pipeline.drop_near_copies(spark, documents(spark, rows), "").collect()
    assert sorted((row.text[0], row.doc_id) for row in kept) == [("a", 1), ("b", None), ("c", None), ("d", 5), ("e", 7), ("f", 7)]


def test_passages_are_cut_from_the_right_row(spark):
    rows = [(1, passage("a")), (7, passage("b", 90)), (7, "start " + passage("a") + " end"), (None, passage("a") + " last"), (None, passage("c"))]
    kept = corpus_pipeline.drop_repeated_passages(spark, documents(spark, rows), "").collect()
    assert {(row.doc_id, row.text) for row in kept} == {
        (1, passage("a")), (7, passage("b", 90)), (7, "start end"), (None, "last"), (None, passage("c"))}
