"""Ranked search against the same scores written in SQL, on texts made up for the tests."""

import random

import duckdb
import pandas as pd
import pytest

from tablesync.llm import lexical


def compared(spark, documents, items):
    db = duckdb.connect()
    db.register("documents", pd.DataFrame(documents, columns=["doc_id", "text"]).astype({"doc_id": "int64"}))
    db.register("benchmark", pd.DataFrame(items, columns=["item_id", "text"]).astype({"item_id": "int64"}))
    expected = sorted(db.sql(lexical.RANKED_DOCUMENTS_SQL).fetchall())
    table = spark.createDataFrame([(*row, 1) for row in documents], "doc_id long, text string, score int").repartition(3)
    found = lexical.search(table, spark.createDataFrame([(*row, 1) for row in items], "item_id long, text string, rank int"))
    assert found.columns == ["item_id", "rank", "doc_id", "score"]
    return sorted(map(tuple, found.collect())), expected


@pytest.mark.parametrize("block", [lexical.BLOCK_BYTES, 2000])
def test_search_matches_scoring_all_pairs(spark, monkeypatch, block):
    monkeypatch.setattr(lexical, "BLOCK_BYTES", block)
    random.seed(2)
    words = [random.choice("abcdéöñ語") * random.randint(1, 3) + str(at) for at in range(300)]

    def text(language, length):
        return "".join(random.choice(words[language::3][: random.choice([5, 100])]) + random.choice([" ", ", ", "\n", "-", "\x7f"]) for _ in range(length))

    documents = [(at, text(at % 3, random.choice([1, 5, 30, 200]))) for at in range(700)]
    documents += [(700 + at, documents[at][1]) for at in range(60)] + [(800, None), (801, ""), (802, "?!"), (803, "ABC ÉA é1 " * 3000), (804, documents[5][1].upper())]
    items = [(at, text(at % 3, random.choice([1, 4, 40]))) for at in range(75)] + [(90, None), (91, "…"), (92, "nowhere"), (93, "a1 a1 a1 b2")]
    found, expected = compared(spark, documents, items)
    assert found == expected and len(found) > 500


def test_empty_tables_and_repeated_queries(spark):
    assert compared(spark, [(1, "a")], []) == ([], [])
    assert compared(spark, [], [(1, "a")]) == ([], [])
    assert compared(spark, [(1, None), (2, "-")], [(1, "a")]) == ([], [])
    documents = spark.createDataFrame([(2, "a b"), (1, "a b"), (None, "a b")], "doc_id long, text string")
    items = spark.createDataFrame([(None, "b"), (None, "b"), (7, "x")], "item_id long, text string")
    assert [tuple(row)[:3] for row in lexical.search(documents, items).orderBy("rank").collect()] == [(None, 1, 1), (None, 2, 2), (None, 3, None)]
