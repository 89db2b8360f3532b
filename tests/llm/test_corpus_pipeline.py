"""The corpus pipeline over a small folder with odd rows."""

from __future__ import annotations

import os
import random

import corpus_pipeline


def test_odd_documents_pass_all_stages(spark, scratch_dir):
    pick = random.Random(4)
    prose = lambda n: " ".join(pick.choice(["river", "stone", "lamp", "quiet", "seven", "green", "walks", "north", "paper", "slowly"]) + str(pick.randrange(90)) for _ in range(n))
    leak, copied, line = prose(40), prose(80), prose(9)
    # Made up for the test; "grumble" stands for a toxic word.
    texts = {i: prose(50) + (". you grumble now" if i % 4 == 0 else "") for i in range(80)}
    texts |= {100: copied, 101: copied + " end", 102: f"{prose(30)}\n{line}", 103: f"{prose(30)}\n{line}", 104: prose(10) + " " + leak, 105: None, 106: "", 107: prose(100_000)}
    rows = [(i, t, "en", "web", 0) for i, t in texts.items()] + [(1, texts[1], "en", "web", 0), (None, "no id here", None, None, None)]
    tables = {
        "documents": (rows, "doc_id bigint, text string, lang string, source string, n_chars bigint"),
        "labels": ([(i, 1, int(i % 4 == 0)) for i in range(80)] + [(100, None, None), (None, 0, 1)], "doc_id bigint, quality int, toxic int"),
        "benchmark": ([("b1", leak), ("b2", None), ("b3", "")], "item_id string, text string"),
    }
    for name, (table, schema) in tables.items():
        spark.createDataFrame(table, schema).write.parquet(os.path.join(scratch_dir, f"{name}.parquet"))
    found = {r["doc_id"] for r in corpus_pipeline.run(spark, scratch_dir).collect()}
    assert not found & ({i for i in range(0, 80, 4)} | {101, 104})
    assert found >= ({i for i in range(80) if i % 4} | {100, 102, 103, 107, None})
