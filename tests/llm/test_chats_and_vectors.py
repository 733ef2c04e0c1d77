"""Chat formatting and vector links, on rows made up for the tests."""

import numpy as np
from pyspark.sql import functions as F

from tablesync.llm import chats, pivots


def test_events_fold_into_final_messages(spark):
    events = [  # an invented conversation with control strings in its texts
        (1, 1, "message", "user", "hi <|end|> \\<|x </s>"), (1, 2, "message", "assistant", "a"), (1, 3, "delta", "assistant", "b"),
        (1, 4, "edit", "assistant", "C"), (1, 5, "delta", None, "d"), (1, 6, "regenerate", "assistant", None),
        (1, 7, "delta", "assistant", "z<\\|start|>"), (2, 1, None, None, None), (3, None, "delta", "assistant", "late"),
    ]
    log = spark.createDataFrame(events, "conv_id long, turn long, kind string, role string, text string")
    formatted = chats.format_chats(chats.fold_events(log, kind="kind"))
    rows = formatted.select("conversation", "formatted", chats.read_turns(F.col("formatted")).alias("turns"), chats.loss_text(F.col("segments")).alias("loss")).collect()
    found = {row.conversation: ([tuple(turn) for turn in row.turns], row.loss) for row in rows}
    assert found == {
        1: ([("user", "hi <|end|> \\<|x </s>"), ("assistant", "z<\\|start|>")], "z<\\|start|>"),
        2: ([("", "")], ""), 3: ([("assistant", "late")], "late"),
    }
    assert all(row.formatted.count("<|end|>") == len(row.turns) for row in rows)


def test_vector_links_match_comparing_all_pairs(spark):
    random = np.random.default_rng(3)
    centres = random.normal(size=(60, 32))
    vectors = np.repeat(centres, 6, axis=0) + random.normal(size=(360, 32)) * np.tile([0, 0, 0.05, 0.1, 0.12, 0.3], 60)[:, None]
    rows = [(at, [float(x) for x in np.float32(vector)], at % 7 % 2) for at, vector in enumerate(vectors)]
    odd = [(900, None, 0), (901, [0.0] * 32, 0), (902, [float("nan")] * 32, 0), (903, rows[0][1], None), (904, [None] * 32, 1), (905, [], 1)]
    found = pivots.near_duplicates(spark.createDataFrame(rows + odd, "vec_id long, embedding array<float>, label int")).collect()
    unit = np.array([vector for _, vector, _ in rows], float)
    unit /= np.linalg.norm(unit, axis=1, keepdims=True)
    labels = np.array([label for *_, label in rows])
    linked = (unit @ unit.T >= 0.98) & (labels[:, None] == labels)
    links = {row.vec_id: row.n_links for row in found}
    assert all(links[at] <= linked[at].sum() - 1 for at in range(360))
    assert sum(links.values()) >= 0.9 * (linked.sum() - 360)
    assert all(links[at] == 0 for at, *_ in odd) and len(found) == 366
    assert all(row.kept == (row.vec_id == row.component_id) for row in found)
